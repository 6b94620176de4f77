WITH degrees AS (
    SELECT count(*) AS "any",
        (SELECT count(*) FROM links WHERE dst = address) AS "in",
        (SELECT count(*) FROM links WHERE src = address) AS "out"
    FROM neighbours GROUP BY address
)
SELECT direction, degree, count(*) AS n_addresses,
    (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM degrees UNPIVOT (degree FOR direction IN ("any", "in", "out"))
GROUP BY direction, degree
