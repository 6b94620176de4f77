WITH degrees AS (SELECT address, count(*) AS d FROM neighbours GROUP BY address),
corners AS (
    SELECT unnest([ab.address, ab.other, bc.other]) AS address
    FROM neighbours ab
    JOIN neighbours bc ON bc.address = ab.other
    JOIN neighbours ac ON ac.address = ab.address AND ac.other = bc.other
    WHERE ab.address < ab.other AND bc.address < bc.other
)
SELECT address, d AS neighbours, count(corners.address) AS triangles,
    CASE WHEN d = 1 THEN 0 ELSE 2 * triangles / (d * (d - 1)) END AS coefficient
FROM degrees LEFT JOIN corners USING (address) GROUP BY address, d
