SELECT *, rank() OVER (ORDER BY balance DESC) AS balance_rank
FROM (
    SELECT address, count(*) AS n_outputs, sum(satoshi)::DECIMAL(38, 0) AS received,
        count(*) FILTER (unspent) AS n_unspent,
        coalesce(sum(satoshi) FILTER (unspent), 0)::DECIMAL(38, 0) AS balance
    FROM coins WHERE address IS NOT NULL GROUP BY address
)
