SELECT to_base64(unhex(md5('PREVIOUS:' || src || ':' || dst)))[1:22] AS id, src, dst,
    dst IN (SELECT block_hash FROM deliveries) AS parent_known
FROM (SELECT block_hash AS src, prev_block_hash AS dst FROM deliveries)
