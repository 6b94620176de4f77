SELECT
    CASE WHEN r.txid IS NULL THEN 'unresolved'
        WHEN signer_address IS NULL AND address IS NULL THEN 'neither'
        WHEN address IS NULL THEN 'signer_only'
        WHEN signer_address IS NULL THEN 'address_only'
        WHEN signer_address = address THEN 'agree'
        ELSE 'differ'
    END AS verdict,
    count(*) AS n_spends,
    sum(satoshi)::DECIMAL(38, 0) AS satoshi,
    count(*) / (SELECT count(*) FROM spends) AS share
FROM spends LEFT JOIN resolved r USING (txid, prev_txid, prev_index)
GROUP BY verdict
