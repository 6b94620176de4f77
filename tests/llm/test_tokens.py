"""Test encoding, packing and token files against whole-text tokenization."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from ledgerloom.llm import patched_frames, queries
from ledgerloom.llm.packing import (
    PackingConfig,
    split_and_pack,
    partition_by_differencing,
    pack_pieces,
    pack_sequences,
)
from ledgerloom.llm.token_files import Shard, read_token_files, write_token_files
from ledgerloom.llm.tokens import Encoder, vocabulary_path
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.tables import assert_same_rows, collect, rows_of

WORDS = queries.PACKING_VOCABULARY
BYTES = queries.TOKEN_FILE_VOCABULARY
TEXT_FRAGMENTS = [
    *"aZ7éΣ漢 \n\t\r'.,!-:|\x1c\x85\xa0́ \0",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), end_id=2)


def encode_token_ids(name, text):
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


def packed_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(name, text) for text in texts]


def test_prepend_normalizer_disables_chunking():
    prefix_tokenizer = Tokenizer.from_file(vocabulary_path(BYTES))
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    ids, _ = Encoder(prefix_tokenizer.to_str(), 2).encode(
        pa.array(["one two", "three four"])
    )
    assert ids.tolist() == [
        *prefix_tokenizer.encode("one two").ids,
        2,
        *prefix_tokenizer.encode("three four").ids,
        2,
    ]


def test_differencing_matches_known_partitions():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in partition_by_differencing(lengths, 2)] == [14, 16]
    assert [load for load, _ in partition_by_differencing(lengths, 3)] == [8, 11, 11]


def test_packing_adds_windows_on_overflow_and_splits_only_to_limit_padding():
    doc_offsets = np.arange(0, 210_001, 2100)
    boundaries, windows = split_and_pack(doc_offsets, 4096, max_padding=0.9)
    assert boundaries.tolist() == doc_offsets.tolist() and len(windows) == 100
    boundaries, windows = split_and_pack(doc_offsets, 4096, max_padding=0.02)
    assert (
        len(windows) <= 53
        and max(np.diff(boundaries)[window].sum() for window in windows) <= 4096
    )


def test_packs_sample_documents_losslessly_with_little_padding(spark, sample_dir):
    pieces = collect(queries.packed_sequences(spark, sample_dir))
    ids = {
        doc["doc_id"]: encode_token_ids(WORDS, doc["text"])
        for doc in rows_of(sample_dir, "documents")
    }
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        encoded = ids[piece["doc_id"]]
        assert piece["start"] == token_counts[piece["doc_id"]] and 4 * piece[
            "doc_tokens"
        ] == len(encoded)
        assert piece["ids_crc32"] == zlib.crc32(
            encoded[4 * piece["start"] :][: 4 * piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(encoded) // 4 for doc_id, encoded in ids.items()
    }
    sequence_lengths = packed_sequence_lengths(pieces)
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) > 0.975 * 4096


def test_packs_edge_case_rows_into_padded_sequences(spark):
    rows = edge_case_rows() + [(n, prose("same", 37)) for n in range(300)]
    config = PackingConfig(
        vocabulary_path(WORDS), capacity=256, pad_id=7, block_bytes=300_000
    )
    pieces = collect(pack_pieces(documents(spark, rows), config))
    assert sum(packed_sequence_lengths(pieces)) == sum(
        len(encode_token_ids(WORDS, text)) // 4 for _, text in rows
    )

    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        expected[piece["sequence_id"]] += piece["ids"]
    padded = [(key, (ids + b"\7\0\0\0" * 256)[:1024]) for key, ids in expected.items()]
    sequences = pack_sequences(documents(spark, rows[::-1]), config)
    assert_same_rows(sequences.select("sequence_id", "ids"), padded)
    assert pack_pieces(documents(spark, []), config).count() == 0


@settings(deadline=None)
@given(st.integers(1, 1500), st.integers(0, 32), st.floats(0, 100), st.randoms())
def test_patched_frames_round_trip(count, bits, percentile, rng):
    ids = np.random.default_rng(count).integers(2**bits, size=count, dtype="<u4")
    ids[:: rng.randint(1, 500)] = rng.randrange(2**32)
    index, data = patched_frames.encode(ids, percentile)
    start, end = sorted(rng.choices(range(count + 1), k=2))
    assert patched_frames.decode(index, data, 0, count).tolist() == ids.tolist()
    assert (
        patched_frames.decode(index, data, start, end).tolist()
        == ids[start:end].tolist()
    )


def test_outlier_does_not_increase_block_bit_width():
    ids = np.arange(512, dtype="<u4") % 8 + 40_000
    ids[5] += 2**20
    index, data = patched_frames.encode(ids, 90)
    assert index.tolist() == [(0, 40_000, 3, 1, 18), (96 + 1 + 18, 40_000, 3, 0, 0)]
    assert len(data) == 2 * 96 + 1 + 18


def test_token_files_match_reference_on_sample_documents(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in rows_of(sample_dir, "documents")
    )
    ids = [encode_token_ids(BYTES, text) for _, text in docs]
    sizes = [len(encoded) // 4 for encoded in ids]
    expected = zip(
        (n for n, _ in docs), accumulate(sizes, initial=0), sizes, map(zlib.crc32, ids)
    )
    assert_same_rows(queries.token_files(spark, sample_dir), expected)


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_round_trip_across_shards(spark, tmp_path):
    rows = edge_case_rows() + [(50 - n, prose(n, n)) for n in range(200)]
    output_dir = f"{tmp_path}/my ids"
    write_token_files(
        documents(spark, rows), output_dir, vocabulary_path(BYTES), shard_tokens=2000
    )
    actual = sorted(
        collect(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert [row["start"] for row in actual[1:]] == [
        *accumulate(r["n_tokens"] for r in actual[:-1])
    ]
    expected = [(doc_id, encode_token_ids(BYTES, text)) for doc_id, text in rows]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in actual], expected)

    files = sorted(Path(output_dir, "shards").iterdir())
    stored_ids = [
        n
        for file in files
        for n in Shard.parse(file.read_bytes()).doc_ids().to_pylist()
    ]
    assert len(files) > 8 and stored_ids == [row["doc_id"] for row in actual]
    assert stored_ids == [None, None, *sorted(n for n, _ in rows if n is not None)]

    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary_path(BYTES))
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="size that was written"):
        read_token_files(spark, output_dir).count()


def test_empty_input_writes_no_shards(spark, tmp_path):
    manifest = write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(BYTES)
    )
    assert manifest.count() == read_token_files(spark, str(tmp_path)).count() == 0
