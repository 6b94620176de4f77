WITH dust AS (
    SELECT *, EXISTS (
        FROM spends s JOIN resolved r USING (txid)
        WHERE s.prev_txid = c.txid AND s.prev_index = c.output_index AND r.address <> c.address
    ) AS exposed
    FROM coins c WHERE address IS NOT NULL AND satoshi BETWEEN 1 AND 1000
)
SELECT txid, count(*) AS n_dust, count(DISTINCT address) AS n_addresses,
    sum(satoshi)::BIGINT AS satoshi,
    count(*) FILTER (NOT unspent) AS n_spent,
    count(DISTINCT address) FILTER (exposed) AS n_exposed
FROM dust GROUP BY txid HAVING n_addresses >= 10
