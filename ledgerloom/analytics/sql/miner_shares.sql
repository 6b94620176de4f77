-- A blob cast to text shows other bytes than printable ASCII as \xNN, which no tag can span.
WITH coinbases AS (
    SELECT block_hash,
        regexp_extract(unhex(coinbase_script)::VARCHAR, '/([A-Za-z0-9 ._-]{3,20})/', 1) AS tag
    FROM graph_txs WHERE is_coinbase
    QUALIFY row_number() OVER (PARTITION BY block_hash ORDER BY tx_index) = 1
)
SELECT *, n_blocks / sum(n_blocks) OVER (PARTITION BY block_week) AS share
FROM (
    SELECT date_trunc('week', block_time)::DATE AS block_week,
        coalesce(nullif(lower(tag), ''), '(unknown)') AS miner, count(*) AS n_blocks
    FROM blocks LEFT JOIN coinbases USING (block_hash) GROUP BY ALL
)
