SELECT s.txid, s.prev_txid, s.prev_index, r.txid IS NOT NULL AS resolved, satoshi, address,
    spender.block_time AS spend_time,
    maker.block_time AS created_time,
    date_diff('second', maker.block_time, spender.block_time) AS age_seconds
FROM spends s
LEFT JOIN resolved r USING (txid, prev_txid, prev_index)
LEFT JOIN dated spender ON spender.txid = s.txid
LEFT JOIN dated maker ON maker.txid = s.prev_txid
