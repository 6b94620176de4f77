WITH placed AS (
    SELECT o.*, is_coinbase,
        rank() OVER (PARTITION BY address ORDER BY block_time, block_hash, tx_index) = 1 AS is_new
    FROM outputs o JOIN dated USING (txid)
),
plain AS (
    SELECT txid FROM placed
    WHERE NOT is_coinbase
        AND txid NOT IN (SELECT txid FROM outputs JOIN resolved USING (txid, address))
    GROUP BY txid
    HAVING count(*) >= 2 AND count(address) = count(*) AND count(*) FILTER (is_new) = 1
)
SELECT txid, output_index, address, satoshi,
    EXISTS (FROM outputs o WHERE o.address = p.address AND o.txid <> p.txid) AS used_again
FROM placed p JOIN plain USING (txid) WHERE is_new
