SELECT date_trunc('hour', block_time) AS hour_start, count(*) AS n_blocks,
    sum(len(txs))::BIGINT AS n_txs, sum(len(amounts))::BIGINT AS n_outputs,
    coalesce(sum(list_sum(amounts)), 0)::DECIMAL(38, 0) AS satoshi
FROM (
    SELECT *, [o.satoshi FOR o IN flatten([t.outputs FOR t IN txs])] AS amounts
    FROM deliveries WHERE delivery = 1
)
GROUP BY ALL
