WITH chosen AS (
    SELECT txid, date_trunc('month', block_time)::DATE AS block_month, is_coinbase,
        count(*) OVER stratum / ceil(count(*) OVER stratum / 20) AS weight
    FROM dated
    WINDOW stratum AS (PARTITION BY date_trunc('month', block_time), is_coinbase)
    QUALIFY row_number() OVER (stratum ORDER BY txid) <= ceil(count(*) OVER stratum / 20)
)
SELECT *,
    (SELECT count(*) FROM outputs o WHERE o.txid = c.txid) AS n_outputs,
    (SELECT count(*) FROM spends s WHERE s.txid = c.txid) AS n_spends
FROM chosen c
