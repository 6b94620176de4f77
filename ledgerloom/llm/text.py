"""Split batches of texts into words, lines and n-grams, stored as byte spans and 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm import arrays

_STEP = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 byte length of a code point, indexed by its lead byte.
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")

# Unicode ranges of spaces, punctuation and symbols: Latin-1, general, CJK, full-width, and emoji.
_WIDE_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FEFF}-\x{FF0F}\x{FF1A}-\x{FF20}"
    r"\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}\x{1F000}-\x{1FAFF}]"
)

# Half-open code point ranges of the scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = {
    "Thai and Lao": (0x0E00, 0x0F00),
    "Myanmar": (0x1000, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "Kana": (0x3040, 0x3100),
    "Han": (0x3400, 0xA000),
    "Han, compatibility": (0xF900, 0xFB00),
    "Han, rare": (0x20000, 0x40000),
}
# The same bounds as four-byte UTF-8 prefixes, which sort in code point order.
_UNSPACED_BOUNDS = np.array(
    [chr(n).encode() for n in sum(_UNSPACED_SCRIPT_RANGES.values(), ())]
).view(">u4")


@dataclass(frozen=True)
class Spans:
    """Ordered byte spans over a batch of texts. `data` holds the newline-terminated UTF-8 texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The number of spans before each text, followed by the total."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each span."""
        return arrays.lengths_to_run_ids(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each span within its text."""
        return arrays.concat_ranges(0, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each span's full contents, read in eight-byte blocks."""
        windows = arrays.sliding_uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = arrays.splitmix64(
            windows[self.starts] & arrays.BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_extra)
        offsets = 8 * arrays.concat_ranges(1, n_extra)
        blocks = windows[self.starts[span_ids] + offsets]
        blocks &= arrays.BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        np.add.at(
            hashes,
            span_ids,
            arrays.splitmix64(blocks + offsets.view(np.uint64) * _STEP),
        )
        return arrays.splitmix64(hashes + lengths.view(np.uint64))

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each span. N-grams are truncated at the start of a text."""
        first_spans = self.offsets[:-1][self.counts > 0]
        ngram_hashes = self.hashes
        for _ in range(n - 1):
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes[first_spans] = 0
            ngram_hashes *= _STEP
            ngram_hashes += self.hashes
        return ngram_hashes if n == 1 else arrays.splitmix64(ngram_hashes)

    def beginnings(self, n: int) -> tuple["Spans", np.ndarray]:
        """Return prefixes of `n` code points and their span indices, skipping shorter spans."""
        indices = np.flatnonzero(self.ends - self.starts >= n)
        ends = self.starts[indices]
        for _ in range(n):
            ends = ends + _CHARACTER_BYTES[self.data.take(ends, mode="clip")]
        in_bounds = ends <= self.ends[indices]
        indices = indices[in_bounds]
        return (
            Spans(self.data, self.text_offsets, self.starts[indices], ends[in_bounds]),
            indices,
        )

    def strings(self) -> pa.Array:
        """Return the spans as an Arrow string array."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        with_gaps = arrays.to_binary(self.data, bounds)
        return with_gaps.take(np.arange(1, len(with_gaps), 2)).view(pa.large_string())

    def characters_before(
        self, byte_offsets: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the texts at `rows`."""
        trail_bytes = np.flatnonzero(is_continuation_byte(self.data))
        starts = self.text_offsets[rows]
        n_trail = np.searchsorted(trail_bytes, byte_offsets) - np.searchsorted(
            trail_bytes, starts
        )
        return byte_offsets - starts - n_trail


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, without normalisation."""
    data, offsets = _to_newline_terminated_bytes(texts)
    return _find_spans(data, offsets, (data != ord(" ")) & ~in_range(data, "\t", "\r"))


def terms(texts: pa.Array) -> Spans:
    """Split texts into lowercase alphanumeric terms, preserving code point offsets.

    In scripts written without spaces, each character is a term.
    """
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    data, offsets = _to_newline_terminated_bytes(normalised)
    spans = _find_spans(
        data,
        offsets,
        in_range(data, "a", "z") | in_range(data, "0", "9") | (data > 127),
    )
    wide_starts = np.flatnonzero(data >= 0xE0)
    prefixes = (
        data.take(wide_starts[:, None] + np.arange(4), mode="clip").view(">u4").ravel()
    )
    unspaced = wide_starts[
        np.searchsorted(_UNSPACED_BOUNDS, prefixes, side="right") % 2 == 1
    ]
    if not len(unspaced):
        return spans
    splits = np.union1d(unspaced, unspaced + _CHARACTER_BYTES[data[unspaced]])
    splits = np.setdiff1d(
        splits, np.append(spans.starts, spans.ends), assume_unique=True
    )
    return Spans(
        data, offsets, np.union1d(spans.starts, splits), np.union1d(spans.ends, splits)
    )


def lines(spans: Spans) -> Spans:
    """Split the texts underlying `spans` into lines, excluding the newline characters."""
    ends = np.flatnonzero(spans.data == ord("\n"))
    return Spans(
        spans.data, spans.text_offsets, np.concatenate([[0], ends + 1])[:-1], ends
    )


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"), "u1"
    )


def _find_spans(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return Spans(data, offsets, edges[0::2].copy(), edges[1::2].copy())
