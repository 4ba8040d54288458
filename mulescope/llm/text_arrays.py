"""Convert batches of texts to flat NumPy arrays of bytes, word hashes or shingle hashes."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CACHE_BLOCK_SIZE = 2**16


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows with the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(
        cls, array: pa.Array, dtype: np.dtype | str | type = np.uint8
    ) -> Self:
        """Interpret each string or binary value as a row of ``dtype``; nulls become empty rows."""
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must have one entry per value."""
        is_nonempty = self.lengths > 0
        totals = np.zeros(len(is_nonempty), dtype)
        totals[is_nonempty] = np.add.reduceat(
            terms, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    """Convert a matrix to a ``RaggedArray`` with the same rows."""
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def build_byte_lookup(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a 256-entry boolean lookup table that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    table[128:] = beyond_ascii
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_byte_runs(
    texts: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Hash each run of bytes selected by ``mask``; return the per-text hashes and run lengths."""
    n_bytes = len(mask)
    continues_run = np.zeros(n_bytes + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1

    # A run's polynomial hash is the difference of two prefix sums, rescaled to start at power zero.
    powers = np.cumprod(np.full(n_bytes + 1, _GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(n_bytes + 1, np.uint64)
    np.cumsum(texts.values * powers[:n_bytes], out=prefix_sums[1:])
    shifts = powers[n_bytes - starts] * pow(_GOLDEN_GAMMA, -n_bytes, 2**64)
    lengths = ends - starts
    hashes = mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * shifts + lengths.view(np.uint64)
    )
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), lengths


def to_lowercase_bytes(texts: pa.Array, pattern: str) -> RaggedArray:
    """Lowercase the texts, replace each match of ``pattern`` with a space, and return the bytes."""
    return RaggedArray.of_binary(
        pc.replace_substring_regex(pc.utf8_lower(texts), pattern, " ")
    )


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and hash each whitespace-delimited token."""
    text_bytes = to_lowercase_bytes(texts, r"[^\x00-\x7f\PZ]|\x{85}")
    return hash_byte_runs(
        text_bytes, ~build_byte_lookup(string.whitespace).take(text_bytes.values)
    )[0]


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and hash each run of letters and digits."""
    text_bytes = to_lowercase_bytes(texts, r"[^\x00-\x7f\pL\pM\pN]")
    is_word_byte = build_byte_lookup(
        string.ascii_lowercase + string.digits, beyond_ascii=True
    )
    return hash_byte_runs(text_bytes, is_word_byte.take(text_bytes.values))[0]


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each shingle of ``size`` words. Shorter texts yield one hash, and empty texts none."""
    padding = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    values = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    lengths = words.lengths + padding
    hashes = values.copy()
    is_complete = np.ones(len(values), bool)
    ends = np.cumsum(lengths)[lengths > 0]
    for offset in range(1, size):
        hashes *= _GOLDEN_GAMMA
        hashes[:-offset] += values[offset:]
        is_complete[ends - offset] = False
    return RaggedArray.of_lengths(
        mix64(hashes[is_complete]), np.maximum(lengths - size + 1, 0)
    )


def compute_minhashes(sets: RaggedArray, n_hashes: int, seed: int) -> np.ndarray:
    """Compute each row's MinHash signature using ``n_hashes`` random 32-bit permutations."""
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * _GOLDEN_GAMMA + seed
    ).astype(np.uint32)
    tokens = sets.values.astype(np.uint32) | 1
    nonempty = np.flatnonzero(sets.lengths)
    signatures = np.zeros((len(sets.lengths), n_hashes), np.uint32)
    # Apply all permutations to one block of rows at a time, while it is still in the CPU cache.
    block_ids = sets.offsets[nonempty] // _CACHE_BLOCK_SIZE
    for rows in (
        np.split(nonempty, np.flatnonzero(np.diff(block_ids)) + 1)
        if len(nonempty)
        else []
    ):
        starts = sets.offsets[rows]
        block, starts = (
            tokens[starts[0] : sets.offsets[rows[-1] + 1]],
            starts - starts[0],
        )
        minima = [
            np.minimum.reduceat(block * multiplier, starts)
            for multiplier in multipliers | 1
        ]
        signatures[rows] = np.stack(minima, axis=1)
    return signatures
