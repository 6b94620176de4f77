SELECT block_hash AS id, prev_block_hash, merkle_root, nonce, block_version,
    65535 / nullif(bits % 16777216, 0) * pow(256, 29 - bits // 16777216) AS difficulty,
    strftime(block_time, '%Y-%m-%dT%H:%M:%S+00:00') AS time_text
FROM deliveries
