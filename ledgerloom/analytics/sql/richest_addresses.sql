WITH ranked AS (
    SELECT block_month,
        (row_number() OVER (PARTITION BY block_month ORDER BY balance DESC, address))::INTEGER
            AS balance_rank,
        address, balance::DECIMAL(38, 0) AS balance
    FROM month_end_balances
    QUALIFY balance_rank <= 100
)
SELECT present.*, past.balance_rank AS previous_rank
FROM ranked present LEFT JOIN ranked past
    ON past.address = present.address AND past.block_month + INTERVAL 1 MONTH = present.block_month
