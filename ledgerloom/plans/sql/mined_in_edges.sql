SELECT block_hash || '-' || tx_index AS id, txid AS src, block_hash AS dst
FROM delivered_txs
