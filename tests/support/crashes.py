"""Fault injection helpers for crash recovery tests."""


def crash_before_commit(graph):
    """Patch a `ShardGraph` to fail after writing its next build's files, before committing them."""
    original_write = graph.ledger.write

    def write_or_crash(batch_id, entries_df):
        if "files" in entries_df.columns:
            entries_df.toArrow()
            raise OSError("made-up crash")
        original_write(batch_id, entries_df)

    object.__setattr__(graph.ledger, "write", write_or_crash)
