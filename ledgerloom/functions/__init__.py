"""Column expressions for hashes, timestamps, headers, transactions, scripts and addresses."""
