WITH RECURSIVE walk(block_hash, own_time, parent, times) AS (
    SELECT block_hash, block_time, prev_block_hash, []::TIMESTAMP[] FROM blocks
    UNION ALL
    SELECT walk.block_hash, own_time, b.prev_block_hash, list_append(times, b.block_time)
    FROM walk JOIN blocks b ON b.block_hash = parent WHERE len(times) < 11
)
SELECT block_hash, len(times)::INTEGER AS ancestors,
    list_sort(times)[len(times) // 2 + 1] AS median_time,
    coalesce(own_time <= median_time, false) AS too_early
FROM walk
QUALIFY len(times) = max(len(times)) OVER (PARTITION BY block_hash)
