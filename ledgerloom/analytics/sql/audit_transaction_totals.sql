WITH txids AS (
    SELECT txid FROM graph_txs UNION SELECT txid FROM outputs UNION SELECT txid FROM spends
),
vertices AS (
    FROM graph_txs QUALIFY row_number() OVER (PARTITION BY txid ORDER BY block_hash, tx_index) = 1
),
compared AS (
    SELECT txid,
        n_outputs::BIGINT AS expected_outputs,
        (SELECT count(*) FROM outputs o WHERE o.txid = t.txid) AS found_outputs,
        CASE WHEN is_coinbase THEN 0 ELSE n_inputs END::BIGINT AS expected_spends,
        (SELECT count(*) FROM spends s WHERE s.txid = t.txid) AS found_spends,
        total_out AS expected_satoshi,
        (SELECT coalesce(sum(satoshi), 0)::BIGINT FROM outputs o WHERE o.txid = t.txid)
            AS found_satoshi
    FROM txids t LEFT JOIN vertices USING (txid)
)
FROM compared
WHERE expected_outputs IS NULL OR expected_outputs <> found_outputs
    OR expected_spends <> found_spends OR expected_satoshi <> found_satoshi
