WITH lined_up AS (
    SELECT file_path, file_size, file_size + 262144 AS cost,
        sum(cost) OVER (ORDER BY file_size DESC, file_path) AS ends, sum(cost) OVER () AS total
    FROM block_files
),
dealt AS (
    SELECT file_path, file_size, floor((ends - cost / 2) / total * 8)::INT AS task FROM lined_up
)
SELECT *, count(*) OVER same AS task_files, (sum(file_size) OVER same)::BIGINT AS task_bytes
FROM dealt
WINDOW same AS (PARTITION BY task)
