"""Encode texts as token ids using a `tokenizers` vocabulary.

Subword merging is by far the most expensive step, and most words repeat. Texts are therefore split
after every word, each distinct chunk is encoded once, and every worker keeps a bounded cache of
encoded chunks. The resulting ids are identical to those from encoding the whole text.
"""

import os
import secrets
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import SharedBroadcast
from ledgerloom.llm.text import in_range

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Per-worker cache limits in bytes: the length of a chunk, and the total size of chunks and ids.
MAX_CACHED_CHUNK_LENGTH = 40
MAX_CACHE_BYTES = 64 * 2**20

_CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})
_CHUNKS_PER_CALL = 128
_PROBE_TEXT = (
    "One word,  it's 12\nlines \n\n  naïve été (x) . self.name well-known end.\n"
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, vocab_path: str, end_id: int
) -> SharedBroadcast:
    """Broadcast an `Encoder` to the executors, where it is reused across tasks."""
    return SharedBroadcast(spark, Encoder(Path(vocab_path).read_text("utf-8"), end_id))


@dataclass
class Encoder:
    """Caching encoder that appends `end_id` to each text and adds no other special tokens."""

    definition: str
    end_id: int
    remembered: pa.Table = field(default_factory=lambda: _CACHE_SCHEMA.empty_table())

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = arrays.from_binary(texts, "u1")
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_after_words:
            is_boundary[2:-1] = _is_word_boundary(data)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)

        chunks = (
            arrays.to_binary(data, bounds).view(pa.large_string()).dictionary_encode()
        )
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices)
        ids, chunk_offsets = arrays.from_binary(encoded, ID_TYPE)
        offsets = chunk_offsets[np.searchsorted(bounds, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self.remembered["chunk"], chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        uncached = chunks.take(misses)
        encoded = pa.table([uncached, self._encode_each(uncached)], _CACHE_SCHEMA)
        ids = [
            *self.remembered["ids"].filter(indices.is_valid()).chunks,
            *encoded["ids"].chunks,
        ]

        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(uncached), MAX_CACHED_CHUNK_LENGTH)
        )
        if self.remembered.nbytes < MAX_CACHE_BYTES:
            self.remembered = pa.concat_tables(
                [self.remembered, cacheable]
            ).combine_chunks()
        return pa.concat_arrays(ids).take(
            pc.inverse_permutation(np.append(hits, misses))
        )

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in separator-delimited batches to amortise the per-call overhead."""
        separator, separator_id = self._separator
        delimited = pc.binary_join_element_wise(chunks.cast(pa.string()), "", separator)
        data, offsets = arrays.from_binary(delimited, "u1")
        batches = arrays.to_binary(
            data, np.append(offsets[:-1:_CHUNKS_PER_CALL], len(data))
        )
        encoded = (self._encode(batch.decode()) for batch in batches.to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        ends = np.flatnonzero(ids == separator_id)
        return arrays.to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separator(self) -> tuple[str, int]:
        """A token absent from all texts, and its id. Delimited chunks are encoded independently."""
        separator = f"\0{secrets.token_urlsafe(12)}"
        self._tokenizer.add_special_tokens([separator])
        return separator, self._tokenizer.token_to_id(separator)

    @cached_property
    def _splits_after_words(self) -> bool:
        """False if splitting changes a probe text's ids, in which case texts are encoded whole."""
        probe = _PROBE_TEXT.encode()
        bounds = [
            0,
            *(2 + np.flatnonzero(_is_word_boundary(np.frombuffer(probe, "u1")))),
            len(probe),
        ]
        ids = (
            self._encode(probe[start:end].decode())
            for start, end in zip(bounds, bounds[1:])
        )
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        return has_pre_tokenizer and list(chain.from_iterable(ids)) == self._encode(
            _PROBE_TEXT
        )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Flag whitespace after non-whitespace, or punctuation after a letter, in `data[2:]`."""
    previous, current = data[1:-1], data[2:]
    after_two_byte_char = in_range(data[:-2], "\xc3", "\xdf")
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (
        in_range(current, "!", "&")
        | in_range(current, "(", ".")
        | in_range(current, ":", ";")
    )
    is_whitespace_boundary = is_whitespace & (
        in_range(previous, "!", "~") | after_two_byte_char
    )
    return is_whitespace_boundary | is_punct & in_range(previous | 0x20, "a", "z")
