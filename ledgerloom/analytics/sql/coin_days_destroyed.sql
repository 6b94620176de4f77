WITH aged AS (
    SELECT spender.block_time::DATE AS block_day, satoshi AS amount,
        greatest(date_diff('second', maker.block_time, spender.block_time), 0) / 86400 AS age
    FROM resolved r
    JOIN dated spender ON spender.txid = r.txid
    JOIN dated maker ON maker.txid = r.prev_txid
)
SELECT block_day, count(*) AS n_spends, sum(amount)::DECIMAL(38, 0) AS satoshi,
    sum(amount / 100000000 * age) AS coin_days,
    sum(amount * age) / nullif(sum(amount), 0) AS mean_age_days
FROM aged GROUP BY block_day
