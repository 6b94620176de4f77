WITH sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM links QUALIFY n >= 8)
SELECT a.src AS address_a, b.src AS address_b, count(*) AS shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n HAVING similarity >= 0.5
