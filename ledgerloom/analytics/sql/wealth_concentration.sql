SELECT block_month, n AS holders, sum(balance)::DECIMAL(38, 0) AS satoshi,
    sum((2 * i - n - 1) * balance) / (n * sum(balance)) AS gini,
    sum(balance) FILTER (i > n - ceil(n / 100)) / sum(balance) AS top_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY block_month ORDER BY balance) AS i,
        count(*) OVER (PARTITION BY block_month) AS n
    FROM month_end_balances
)
GROUP BY block_month, n
