SELECT prev_txid, prev_index, s.txid,
    count(*) OVER claims AS rivals,
    block_time AS spend_time,
    row_number() OVER (claims ORDER BY block_time NULLS LAST, s.txid) AS claim_rank,
    satoshi
FROM spends s LEFT JOIN resolved USING (txid, prev_txid, prev_index) LEFT JOIN dated USING (txid)
WINDOW claims AS (PARTITION BY prev_txid, prev_index)
QUALIFY rivals > 1
