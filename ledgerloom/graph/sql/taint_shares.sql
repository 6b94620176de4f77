WITH RECURSIVE marked AS MATERIALIZED (
    SELECT *, coalesce(address IN (SELECT address FROM cases), false) AS watched FROM coins
),
taint(step, txid, output_index, satoshi, unspent, watched, share) AS (
    SELECT 0, txid, output_index, satoshi, unspent, watched, watched::DOUBLE FROM marked
    UNION ALL
    SELECT step + 1, txid, output_index, satoshi, unspent, watched,
        CASE WHEN watched THEN 1 ELSE coalesce(mean, 0) END
    FROM taint LEFT JOIN (
        SELECT s.txid, sum(satoshi * share) / nullif(sum(satoshi), 0) AS mean
        FROM spends s JOIN taint t ON t.txid = s.prev_txid AND t.output_index = s.prev_index
        GROUP BY s.txid
    ) USING (txid)
    WHERE step < 10
)
SELECT txid, output_index, share, share * satoshi AS tainted_satoshi, unspent
FROM taint WHERE step = 10 AND share > 0
