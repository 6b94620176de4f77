WITH sent AS (
    SELECT txid, address AS src,
        sum(satoshi) / nullif(sum(sum(satoshi)) OVER (PARTITION BY txid), 0) AS share
    FROM resolved GROUP BY txid, address
),
received AS (SELECT txid, address AS dst, sum(satoshi) AS amount FROM outputs GROUP BY ALL)
SELECT src, dst, count(*) AS n_txs, sum(amount * coalesce(share, 0)) AS satoshi
FROM sent JOIN received USING (txid) WHERE src <> dst GROUP BY ALL
