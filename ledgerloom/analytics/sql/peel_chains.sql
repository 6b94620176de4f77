WITH RECURSIVE peels AS (
    SELECT txid, min(satoshi) AS smaller, max(satoshi) AS larger,
        arg_max(output_index, satoshi) AS larger_index
    FROM outputs
    WHERE txid IN (SELECT txid FROM spends GROUP BY txid HAVING count(*) = 1)
    GROUP BY txid HAVING count(*) = 2 AND larger > 9 * smaller
),
successors AS (
    SELECT p.txid, min(s.txid) AS successor
    FROM peels p JOIN spends s ON s.prev_txid = p.txid AND s.prev_index = p.larger_index
    WHERE s.txid IN (SELECT txid FROM peels) GROUP BY p.txid
),
walk(first_txid, txid, step) AS (
    SELECT txid, txid, 0 FROM peels WHERE txid NOT IN (SELECT successor FROM successors)
    UNION ALL SELECT first_txid, successor, step + 1 FROM walk JOIN successors USING (txid)
)
SELECT first_txid, arg_max(txid, step) AS last_txid, count(*) AS n_peels,
    sum(smaller)::DECIMAL(38, 0) AS peeled_satoshi, arg_max(larger, step) AS remaining_satoshi
FROM walk JOIN peels USING (txid) GROUP BY first_txid HAVING n_peels >= 3
