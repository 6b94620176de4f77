WITH events AS (
    SELECT address, role, block_time::DATE AS block_day,
        min(block_time::DATE) OVER (PARTITION BY address) AS first_day
    FROM (
        SELECT txid, address, 'receives' AS role FROM outputs
        UNION ALL SELECT txid, address, 'sends' FROM resolved
    ) JOIN dated USING (txid)
    WHERE address IS NOT NULL
)
SELECT block_day,
    count(DISTINCT address) FILTER (role = 'receives') AS receivers,
    count(DISTINCT address) FILTER (role = 'sends') AS senders,
    count(DISTINCT address) AS active,
    count(DISTINCT address) FILTER (block_day = first_day) AS first_seen
FROM events GROUP BY block_day
