WITH timed AS (
    SELECT txid, src, dst, epoch(block_time)::BIGINT AS moment FROM payments JOIN dated USING (txid)
),
delays AS (
    SELECT p.txid, p.src, p.dst, min(back.moment - p.moment) AS delay
    FROM timed p LEFT JOIN timed back
        ON back.src = p.dst AND back.dst = p.src AND back.txid <> p.txid
        AND back.moment BETWEEN p.moment AND p.moment + 604800
    GROUP BY ALL
)
SELECT src, dst, count(*) AS n_payments, count(delay) AS n_returned,
    min(delay) AS min_delay, max(delay) AS max_delay
FROM delays GROUP BY src, dst HAVING n_returned > 0
