"""Vectorized tokenization and hashing of text batches, using flat NumPy arrays to avoid per-word Python loops."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 64-bit golden ratio constant: an odd multiplier whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Index n holds the bitmask for the n low-order bytes.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from Arrow strings or binaries. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row lengths and the given values."""
        return Ragged(values, self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to zero."""
        non_empty = self.bounds[1:] > self.bounds[:-1]
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return self.holding(values).where(is_first[:-1])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def minhash_multipliers(num_hashes: int) -> np.ndarray:
    """Return deterministic odd multipliers. Each permutes the 32-bit hash space and acts as one MinHash function."""
    return (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )


def minhash_signatures(hashes: Ragged, num_hashes: int) -> np.ndarray:
    """Compute a signature matrix with ``num_hashes`` MinHash values for each row of 64-bit hashes."""
    hashes32 = hashes.values.astype(np.uint32)
    return np.stack(
        [
            hashes.holding(hashes32 * factor).reduce(np.minimum)
            for factor in minhash_multipliers(num_hashes)
        ],
        axis=1,
    )


class Words:
    """Words in a batch of texts, defined as maximal runs of ``in_word`` bytes. ``bounds`` groups them by text."""

    def __init__(self, texts: Ragged, in_word: np.ndarray):
        prev_in_word = np.concatenate([[False], in_word])
        next_in_word = np.concatenate([in_word, [False]])
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.bounds] = True
        self.texts = texts
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(
            len(texts.values) + 1, "<u8", padded, strides=(1,)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into one integer."""
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word, grouped by text."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.packed(self.starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        num_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_blocks)
        offset = 8 * concat_ranges(np.ones_like(num_blocks), num_blocks)
        tail_blocks = self.packed(
            self.starts[word_idx] + offset, lengths[word_idx] - offset
        )
        hashes[long_words] += Ragged(
            mix64(mix64(tail_blocks) + offset.astype(np.uint64)),
            lengths_to_offsets(num_blocks),
        ).reduce()
        return Ragged(hashes, self.bounds)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase A to Z and split on ASCII whitespace. Punctuation is treated as part of a word."""
    raw = Ragged.of_bytes(texts)
    data = raw.values | (((raw.values - ord("A")) < 26).view(np.uint8) << 5)
    return Words(raw.holding(data), (data != ord(" ")) & ((data - ord("\t")) > 4))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Lowercase and split into runs of Unicode letters, marks and digits. Punctuation separates words."""
    lowercased = Ragged.of_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    in_word = ((data - ord("a")) < 26) | ((data - ord("0")) < 10) | (data >= 0x80)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_separator = ~_alphanumeric_mask()[code_points]
    in_word[concat_ranges(lead_offsets[is_separator], widths[is_separator])] = False
    return Words(lowercased, in_word)


@cache
def _alphanumeric_mask() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LMN"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )


def shingles(word_hashes: Ragged, ngram_size: int) -> Ragged:
    """Hash every word n-gram, in order. A non-empty text with fewer than ``ngram_size`` words yields one shingle."""
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], ngram_size - 1), 0
    )
    num_windows = max(len(padded) - ngram_size + 1, 0)
    rolling_hashes = padded[:num_windows]
    for step in range(1, ngram_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[step : step + num_windows]
        )
    counts = np.maximum(word_hashes.lengths - ngram_size + 1, word_hashes.lengths > 0)
    starts = word_hashes.bounds[:-1] + (ngram_size - 1) * np.arange(len(word_hashes))
    return Ragged(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
