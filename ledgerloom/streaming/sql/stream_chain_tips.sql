SELECT block_hash,
    CASE WHEN block_time IS NULL THEN 'missing' WHEN n IS NULL THEN 'tip' ELSE 'fork' END AS status,
    coalesce(n, 0) AS children, block_time
FROM blocks FULL JOIN (
    SELECT prev_block_hash AS block_hash, count(*) AS n FROM blocks GROUP BY prev_block_hash
) USING (block_hash)
WHERE block_time IS NULL OR n IS DISTINCT FROM 1
