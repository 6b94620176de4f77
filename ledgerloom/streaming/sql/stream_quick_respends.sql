SELECT DISTINCT i.block_hash AS spend_block, i.txid, o.block_hash AS created_block,
    prev_txid, prev_index, satoshi,
    date_diff('second', o.block_time, i.block_time) AS delay_seconds
FROM delivered_inputs i JOIN delivered_outputs o ON o.txid = prev_txid AND output_index = prev_index
WHERE NOT i.is_coinbase AND abs(delay_seconds) <= 86400
