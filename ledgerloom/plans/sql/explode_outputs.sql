SELECT block_hash, tx_index, txid, output_index, satoshi, lower(hex(script)) AS script_hex
FROM delivered_outputs
