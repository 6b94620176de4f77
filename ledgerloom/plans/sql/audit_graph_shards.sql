WITH RECURSIVE elements AS (
    SELECT regexp_extract(file_path, '(?s)^epgm/[^/]+/(.+)\.txt$', 1) AS shard,
        doc ->> '$.Meta.Label' AS label, doc ->> 'Id' AS id,
        doc ->> 'Source' AS src, doc ->> 'Target' AS dst, doc -> 'Data' AS data
    FROM (SELECT file_path, try_cast(line_text AS JSON) AS doc FROM graph_lines)
    WHERE shard <> '' AND id IS NOT NULL
),
edges AS (SELECT DISTINCT * EXCLUDE (data) FROM elements WHERE src IS NOT NULL AND dst IS NOT NULL),
owned AS (
    SELECT e.shard, e.src AS id
    FROM edges e JOIN elements a ON a.shard = e.shard AND a.id = e.dst
    WHERE e.label = 'LOCKED_AT' AND a.label = 'address'
),
whole_outputs AS (
    SELECT o.shard, p.src AS txid, list(o.id) AS ids
    FROM elements o JOIN edges p ON p.shard = o.shard AND p.dst = o.id
    WHERE o.label = 'txout' AND p.label = 'PRODUCED' AND (
        EXISTS (FROM owned WHERE owned.shard = o.shard AND owned.id = o.id)
        OR NOT regexp_full_match(
            concat(data ->> 'ScriptLength', ' ', data ->> 'Script'),
            '25 OP_DUP OP_HASH160 [0-9a-f]{40} OP_EQUALVERIFY OP_CHECKSIG'
            || '|(35 0[23][0-9a-f]{64}|67 0[467][0-9a-f]{128}) OP_CHECKSIG'
        )
    )
    GROUP BY ALL
),
whole_txs AS (
    SELECT DISTINCT t.shard, t.id AS txid, true AS is_whole
    FROM elements t LEFT JOIN whole_outputs o ON o.shard = t.shard AND o.txid = t.id
    WHERE t.label = 'tx'
        AND list_has_all(
            coalesce(o.ids, []), [t.id || '-' || n FOR n IN range((data ->> 'NoOfOutputs')::INT)]
        )
        AND ((data ->> 'IsCoinBase') = 'true' OR (data ->> 'NoOfInputs')::INT = (
            SELECT count(DISTINCT s.src) FROM edges s
            WHERE s.label = 'SPENT' AND s.shard = t.shard AND s.dst = t.id
        ))
),
mined AS (
    SELECT DISTINCT shard, dst AS block_hash, src AS txid,
        try_cast(regexp_extract(id, '-(\d+)$', 1) AS HUGEINT) AS place
    FROM edges WHERE label = 'MINED_IN'
),
levels AS (
    SELECT shard, block_hash, list(
        array_to_string(list_reverse(regexp_extract_all(lower(txid), '..')), '') ORDER BY place
    ) AS hashes
    FROM mined
    GROUP BY ALL
    HAVING bool_and(place IS NOT NULL AND regexp_full_match(txid, '[0-9a-fA-F]{64}'))
    UNION ALL
    SELECT shard, block_hash, [
        sha256(unhex(sha256(unhex(hashes[n] || coalesce(hashes[n + 1], hashes[n])))))
        FOR n IN range(1, len(hashes) + 1, 2)
    ]
    FROM levels WHERE len(hashes) > 1
),
headers AS (
    SELECT b.shard, b.id AS block_hash, (data ->> 'MerkleRoot')
        = array_to_string(list_reverse(regexp_extract_all(hashes[1], '..')), '') AS is_met
    FROM elements b
    LEFT JOIN levels ON levels.shard = b.shard AND levels.block_hash = b.id AND len(hashes) = 1
    WHERE label = 'block'
),
judged AS (
    SELECT shard, block_hash, count(DISTINCT txid) AS n_txs,
        count(DISTINCT txid) FILTER (is_whole IS NULL) AS n_incomplete,
        coalesce(bool_or(is_met), false) AS merkle_ok
    FROM (FROM mined LEFT JOIN whole_txs USING (shard, txid) UNION ALL BY NAME FROM headers)
    GROUP BY ALL
)
SELECT *, bool_or(n_incomplete > 0 OR NOT merkle_ok) OVER (PARTITION BY shard) AS redo FROM judged
