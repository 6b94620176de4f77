SELECT block_hash, tx_index, txid, input_index, is_coinbase, prev_txid, prev_index, sequence_no,
    lower(hex(script)) AS script_hex,
    [lower(hex(item)) FOR item IN witness] AS witness_hex
FROM delivered_inputs
