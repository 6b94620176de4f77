WITH RECURSIVE voters AS MATERIALIZED (
    FROM neighbours UNION SELECT address, address FROM neighbours
),
labelled(step, address, label) AS (
    SELECT DISTINCT 0, address, address FROM neighbours
    UNION ALL
    SELECT step + 1, v.address, label
    FROM voters v JOIN labelled l ON l.address = v.other
    WHERE step < 5 GROUP BY step, v.address, label
    QUALIFY row_number() OVER (PARTITION BY v.address ORDER BY count(*) DESC, label) = 1
)
SELECT address, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE step = 5
