WITH stored(label, id) AS (
    SELECT 'block', block_hash FROM blocks
    UNION SELECT 'tx', txid FROM graph_txs
    UNION SELECT 'txout', txid || '-' || output_index FROM outputs
    UNION SELECT 'address', address FROM outputs WHERE address IS NOT NULL
),
edges(src_label, src, dst_label, dst) AS (
    SELECT 'tx', txid, 'block', block_hash FROM graph_txs
    UNION SELECT 'tx', txid, 'txout', txid || '-' || output_index FROM outputs
    UNION SELECT 'txout', prev_txid || '-' || prev_index, 'tx', txid FROM spends
    UNION SELECT 'block', block_hash, 'block', prev_block_hash FROM blocks
    UNION SELECT 'txout', txid || '-' || output_index, 'address', address
        FROM outputs WHERE address IS NOT NULL
),
incoming AS (SELECT dst_label AS label, dst AS id, count(*) AS n FROM edges GROUP BY ALL),
outgoing AS (SELECT src_label AS label, src AS id, count(*) AS n FROM edges GROUP BY ALL)
SELECT label, id, stored.id IS NULL AS stub,
    coalesce(incoming.n, 0) AS in_edges, coalesce(outgoing.n, 0) AS out_edges
FROM stored FULL JOIN incoming USING (label, id) FULL JOIN outgoing USING (label, id)
