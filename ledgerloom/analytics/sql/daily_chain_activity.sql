SELECT *, (sum(n_txs) OVER (ORDER BY block_day ROWS 6 PRECEDING))::BIGINT AS txs_7_days
FROM (
    SELECT block_day,
        (SELECT count(*) FROM blocks b WHERE b.block_time::DATE = block_day) AS n_blocks,
        count(txid) AS n_txs,
        coalesce(sum(total_out) FILTER (NOT is_coinbase), 0)::DECIMAL(38, 0) AS moved,
        coalesce(sum(total_out) FILTER (is_coinbase), 0)::DECIMAL(38, 0) AS mined,
        count(*) FILTER (has_witness) / nullif(count(txid), 0) AS witness_share
    FROM days LEFT JOIN dated ON block_time::DATE = block_day
    GROUP BY block_day
)
