"""Storage for job data: scratch tables, upsert tables and text outputs."""
