"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
),
kinds AS (
    SELECT part, failed, count(*) AS n,
        count_if(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
        count_if(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
    FROM judged
    GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM kinds, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        coalesce(sum(n_good) FILTER (fails AND NOT is_gone), 0)::BIGINT AS good_lost,
        coalesce(sum(n_toxic) FILTER (fails AND NOT is_gone), 0)::BIGINT AS toxic_lost
    FROM outcomes
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM counted
"""
