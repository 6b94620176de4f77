WITH RECURSIVE walk(block_hash, root_hash, height) AS (
    SELECT block_hash, block_hash, 0::BIGINT FROM blocks
    WHERE prev_block_hash NOT IN (SELECT block_hash FROM blocks)
    UNION ALL
    SELECT b.block_hash, root_hash, height + 1
    FROM walk JOIN blocks b ON b.prev_block_hash = walk.block_hash
)
SELECT *, (SELECT count(*) FROM blocks WHERE prev_block_hash = walk.block_hash) AS children
FROM walk
