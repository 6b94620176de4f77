SELECT address, count(*) FILTER (unspent) AS n_unspent,
    coalesce(sum(satoshi) FILTER (unspent), 0)::DECIMAL(38, 0) AS balance
FROM coins WHERE address IS NOT NULL GROUP BY address
