SELECT block_day, len(sorted) AS n_txs, list_sum(sorted)::DECIMAL(38, 0) AS total_fee,
    sorted[(10 * n_txs + 99) // 100] AS p10,
    sorted[(50 * n_txs + 99) // 100] AS p50,
    sorted[(90 * n_txs + 99) // 100] AS p90,
    sorted[(99 * n_txs + 99) // 100] AS p99,
    sorted[-1] AS max_fee
FROM (
    SELECT block_time::DATE AS block_day, list(fee ORDER BY fee) AS sorted
    FROM fees WHERE fee IS NOT NULL GROUP BY ALL
)
