"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with `doc_id` and `text` and reads other columns only on request,
so extra columns never collide with its output. Null text is treated as an empty string, texts are
always processed in full, and an empty input produces an empty result.
"""
