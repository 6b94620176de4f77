WITH shapes AS (
    SELECT txid, satoshi AS denomination, count(*) AS equal_outputs,
        (SELECT count(*) FROM outputs every WHERE every.txid = o.txid) AS n_outputs,
        (SELECT count(*) FROM spends s WHERE s.txid = o.txid) AS n_spends
    FROM outputs o WHERE satoshi > 0 GROUP BY txid, satoshi
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY count(*) DESC, satoshi DESC) = 1
),
mixes AS (FROM shapes WHERE equal_outputs >= 3 AND n_spends >= equal_outputs)
SELECT *, (
    SELECT count(*) FROM spends s WHERE s.txid = m.txid AND prev_txid IN (SELECT txid FROM mixes)
) AS remixed_spends
FROM mixes m
