-- The terms that all definitions share, as the body of a WITH clause. Times are plain UTC.
blocks AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(block_time)) AS block_time)
    FROM graph_blocks
),
outputs AS (SELECT DISTINCT * FROM graph_txouts),
spends AS (SELECT DISTINCT * FROM graph_spends),
dated AS (
    SELECT t.*, b.block_time
    FROM graph_txs t JOIN blocks b USING (block_hash)
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY block_time, block_hash, tx_index) = 1
),
resolved AS (
    SELECT s.txid, s.prev_txid, s.prev_index, o.satoshi, o.address
    FROM spends s JOIN outputs o ON o.txid = s.prev_txid AND o.output_index = s.prev_index
),
coins AS (
    SELECT o.*, NOT EXISTS (
        FROM spends s WHERE s.prev_txid = o.txid AND s.prev_index = o.output_index
    ) AS unspent
    FROM outputs o
),
fees AS (
    SELECT d.*,
        coalesce(r.n, 0)::INTEGER AS resolved_inputs,
        coalesce(r.total, 0)::BIGINT AS total_in,
        CASE WHEN s.n = d.n_inputs AND r.n = s.n THEN (r.total - total_out)::BIGINT END AS fee
    FROM dated d
    LEFT JOIN (SELECT txid, count(*) AS n FROM spends GROUP BY txid) s USING (txid)
    LEFT JOIN (
        SELECT txid, count(*) AS n, sum(satoshi) AS total FROM resolved GROUP BY txid
    ) r USING (txid)
    WHERE NOT is_coinbase
),
lifetimes AS (
    SELECT o.*, d.block_time AS made, (
        SELECT min(block_time) FROM spends s JOIN dated USING (txid)
        WHERE s.prev_txid = o.txid AND s.prev_index = o.output_index
    ) AS spent
    FROM outputs o JOIN dated d USING (txid)
),
days AS (
    SELECT unnest(
        generate_series(min(block_time)::DATE, max(block_time)::DATE, INTERVAL 1 DAY)
    )::DATE AS block_day
    FROM blocks
),
month_end_balances AS (
    SELECT block_month, address, sum(satoshi) AS balance
    FROM (SELECT DISTINCT date_trunc('month', block_day)::DATE AS block_month FROM days)
    JOIN lifetimes ON made < block_month + INTERVAL 1 MONTH
        AND coalesce(spent, 'infinity') >= block_month + INTERVAL 1 MONTH
    WHERE address IS NOT NULL
    GROUP BY ALL
    HAVING sum(satoshi) > 0
),
payments AS (
    SELECT DISTINCT txid, r.address AS src, o.address AS dst
    FROM resolved r JOIN outputs o USING (txid)
    WHERE r.address <> o.address
),
links AS (SELECT DISTINCT src, dst FROM payments),
neighbours AS (SELECT src AS address, dst AS other FROM links UNION SELECT dst, src FROM links),
cases AS (SELECT DISTINCT case_name, address FROM watchlist WHERE address IS NOT NULL),
deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(block_time)) AS block_time),
        row_number() OVER (PARTITION BY block_hash) AS delivery
    FROM parsed_blocks
),
delivered_txs AS (
    SELECT *,
        len(inputs) = 1 AND inputs[1].prev_txid = repeat('0', 64)
            AND inputs[1].prev_index = 4294967295 AS is_coinbase
    FROM (
        SELECT block_hash, block_time, delivery, unnest(txs, max_depth := 2),
            (generate_subscripts(txs, 1) - 1)::INTEGER AS tx_index
        FROM deliveries
    )
),
delivered_inputs AS (
    SELECT * EXCLUDE (inputs, outputs), unnest(inputs, max_depth := 2),
        (generate_subscripts(inputs, 1) - 1)::INTEGER AS input_index
    FROM delivered_txs
),
delivered_outputs AS (
    SELECT * EXCLUDE (inputs, outputs), unnest(outputs, max_depth := 2),
        (generate_subscripts(outputs, 1) - 1)::INTEGER AS output_index
    FROM delivered_txs
)
