SELECT txid, block_time, n_inputs, resolved_inputs, total_in, total_out, fee FROM fees
