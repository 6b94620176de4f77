SELECT to_base64(unhex(md5('PRODUCED:' || src || ':' || dst)))[1:22] AS id, src, dst
FROM (SELECT txid AS src, txid || '-' || output_index AS dst FROM delivered_outputs)
