WITH RECURSIVE walk(case_name, address, hops, via) AS (
    SELECT case_name, address, 0, NULL::VARCHAR FROM cases
    UNION ALL
    SELECT case_name, dst, hops + 1, min(src)
    FROM walk JOIN links ON src = address WHERE hops < 6 GROUP BY ALL
)
FROM walk QUALIFY hops = min(hops) OVER (PARTITION BY case_name, address)
