SELECT block_day, count(*) AS n_blocks, avg(difficulty) AS mean_difficulty,
    sum(difficulty) * pow(2, 32) / 86400 AS hash_rate,
    avg(gap) AS mean_interval, max(gap) AS max_interval,
    count(*) FILTER (gap < 0) AS backward_blocks
FROM (
    SELECT b.block_time::DATE AS block_day,
        65535 / (b.bits % 16777216) * pow(256, 29 - b.bits // 16777216) AS difficulty,
        date_diff('second', parent.block_time, b.block_time) AS gap
    FROM blocks b LEFT JOIN blocks parent ON parent.block_hash = b.prev_block_hash
)
GROUP BY block_day
