SELECT txid AS id, block_hash, block_hash || '-' || tx_index AS mined_in_id, tx_version,
    len([i FOR i IN inputs IF len(i.witness) > 0]) > 0 AS has_witness,
    len(inputs)::INTEGER AS n_inputs,
    len(outputs)::INTEGER AS n_outputs,
    coalesce(list_sum([o.satoshi FOR o IN outputs]), 0)::BIGINT AS total_out,
    CASE WHEN lock_time < 500000000 THEN 'Height : ' || lock_time
        ELSE strftime(make_timestamp(lock_time * 1000000), 'Date : %m/%d/%Y %H:%M:%S +00:00')
    END AS lock_time_text,
    is_coinbase,
    CASE WHEN is_coinbase THEN octet_length(inputs[1].script)::INTEGER END AS script_length,
    CASE WHEN is_coinbase THEN lower(hex(inputs[1].script)) END AS script_hex
FROM delivered_txs
