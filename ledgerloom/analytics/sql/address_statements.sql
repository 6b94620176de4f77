WITH entries AS (
    SELECT address, txid, sum(credit)::BIGINT AS received, sum(debit)::BIGINT AS sent
    FROM (
        SELECT address, txid, satoshi AS credit, 0 AS debit FROM outputs
        UNION ALL SELECT address, txid, 0, satoshi FROM resolved
    )
    WHERE address IS NOT NULL GROUP BY ALL
)
SELECT address, txid, row_number() OVER account AS entry_no, block_time, received, sent,
    (sum(received - sent) OVER account)::DECIMAL(38, 0) AS balance
FROM entries JOIN dated USING (txid)
WINDOW account AS (PARTITION BY address ORDER BY block_time, block_hash, tx_index)
