WITH RECURSIVE vertices AS MATERIALIZED (
    SELECT address, count(*) OVER () AS n,
        (SELECT count(*) FROM links WHERE src = address) AS payees
    FROM (SELECT DISTINCT address FROM neighbours)
),
scores(step, address, n, payees, score) AS (
    SELECT 0, address, n, payees, 1 / n FROM vertices
    UNION ALL
    SELECT step + 1, address, n, payees,
        0.15 / n + 0.85 * (
            coalesce(incoming, 0) + coalesce(sum(score) FILTER (payees = 0) OVER (), 0) / n
        )
    FROM scores LEFT JOIN (
        SELECT dst AS address, sum(score / payees) AS incoming
        FROM scores JOIN links ON src = scores.address GROUP BY dst
    ) USING (address)
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
