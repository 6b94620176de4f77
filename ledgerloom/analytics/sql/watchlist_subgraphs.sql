WITH touching AS (
    SELECT case_name, txid FROM cases JOIN outputs USING (address)
    UNION SELECT case_name, txid FROM cases JOIN resolved USING (address)
)
SELECT case_name, 'SPENT' AS label, prev_txid || '-' || prev_index AS src, txid AS dst
FROM touching JOIN spends USING (txid)
UNION SELECT case_name, 'PRODUCED', txid, txid || '-' || output_index
FROM touching JOIN outputs USING (txid)
UNION SELECT case_name, 'LOCKED_AT', txid || '-' || output_index, address
FROM touching JOIN outputs USING (txid) WHERE address IS NOT NULL
UNION SELECT case_name, 'LOCKED_AT', prev_txid || '-' || prev_index, address
FROM touching JOIN resolved USING (txid) WHERE address IS NOT NULL
