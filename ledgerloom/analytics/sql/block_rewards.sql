WITH rewards AS (
    SELECT b.block_hash, b.block_time,
        (sum(t.total_out) FILTER (t.is_coinbase))::BIGINT AS claimed,
        coalesce(sum(fee) FILTER (NOT t.is_coinbase), 0)::BIGINT AS fees,
        count(*) FILTER (NOT t.is_coinbase AND fee IS NULL) AS unknown_fees
    FROM blocks b
    LEFT JOIN (SELECT DISTINCT * FROM graph_txs) t ON t.block_hash = b.block_hash
    LEFT JOIN fees f ON f.txid = t.txid
    GROUP BY ALL
)
SELECT *, CASE WHEN unknown_fees = 0 THEN claimed - fees END AS minted FROM rewards
