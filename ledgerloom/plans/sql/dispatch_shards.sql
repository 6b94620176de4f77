SELECT file_path, file_size, count(*) OVER () AS shards_sent
FROM shard_objects
WHERE starts_with(file_path, 'output/') AND ends_with(file_path, '.gz')
