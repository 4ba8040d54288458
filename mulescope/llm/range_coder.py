"""Range coding for blocks of token ids, using an adaptive mixture of order-0, 1 and 2 models.

Given the preceding ids ``a b``, the probability of id ``x`` is

    w * [x followed "a b" last time] + (1 - w) * (count(b x) + d * P0(x)) / (count(b) + d)

``P0`` is the relative frequency of ``x``, and ``d`` is one plus the number of ids seen exactly once
after ``b``. The weight ``w`` depends on the number of consecutive correct predictions for "a b",
and is learnt by online expectation maximisation. The model is reset for every block and all
rounding is platform-independent, so the decoder reconstructs it exactly.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep under a shared model, so each step takes only a few vectorized operations.
Predictions and weights are updated at every step. Counts are updated in batches: frequently at
first, then every 128 steps until the block ends, halving the older counts each time to track drift.

Block layout: the header, each lane's word count as a 16-bit integer, then the lanes' 32-bit words.
All integers are unsigned and little-endian.
"""

import struct
import zlib

import numpy as np

MAX_BLOCK_IDS = 2**24

# Magic bytes, CRC-32 of the remaining bytes, id count, exclusive id bound, and CRC-32 of the ids.
_MAGIC_BYTES = b"CMR2"
_SEAL, _SEAL_BYTES = "<4sI", 8
_HEADER, _HEADER_BYTES = "<III", 12

_IDS_PER_LANE = 1024
_STRIP_ROWS = 32
_EARLY_COUNTS, _STEPS_PER_COUNT = (2, 8, 32), 128
_WEIGHT_BITS = 12
_MAX_WEIGHT = 2**_WEIGHT_BITS - 2**6
_STREAK_BITS = 3
_STREAKS = 2**_STREAK_BITS
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1
_FULL_RANGE = 2**63 - 1
_MIN_RANGE = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block fails its integrity checks."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress between 1 and ``MAX_BLOCK_IDS`` token ids, each less than ``MAX_BLOCK_IDS``."""
    if (
        not 0 < len(ids) <= MAX_BLOCK_IDS
        or (id_bound := int(ids.max()) + 1) > MAX_BLOCK_IDS
    ):
        raise ValueError(
            f"a block holds from 1 to {MAX_BLOCK_IDS} ids below that number"
        )
    n_steps, n_lanes = _compute_lane_shape(len(ids))
    grid = _transpose_blocked(
        np.pad(ids, (0, n_steps * n_lanes - len(ids))).reshape(n_lanes, n_steps)
    )
    model = _ProbabilityModel(grid, id_bound)
    encoder = _RangeEncoder(n_lanes)
    for step in range(n_steps):
        model.predict(step, encoder.range)
        pairs, escaped = model.pairs_ending_in(grid[step])
        encoder.narrow(*model.observe(pairs, escaped))
        if len(escaped):
            encoder.narrow(
                *model.order0_share(encoder.range[escaped], grid[step][escaped]),
                escaped,
            )
    checksum = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    body = struct.pack(_HEADER, len(ids), id_bound, checksum) + encoder.finish()
    return struct.pack(_SEAL, _MAGIC_BYTES, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[_SEAL_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_SEAL, block) != (
        _MAGIC_BYTES,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the checksum of a block's bytes does not match")
    n_ids, id_bound, checksum = struct.unpack_from(_HEADER, body)
    n_steps, n_lanes = _compute_lane_shape(n_ids)
    grid = np.zeros((n_steps, n_lanes), "<u4")
    model = _ProbabilityModel(grid, id_bound)
    decoder = _RangeDecoder(body[_HEADER_BYTES:], n_lanes)
    for step in range(n_steps):
        model.predict(step, decoder.range)
        pairs = model.pairs_at(decoder.code)
        grid[step] = _gather_unchecked(model.second_ids, pairs)
        escaped = (grid[step] == id_bound).nonzero()[0]
        decoder.narrow(*model.observe(pairs, escaped))
        if len(escaped):
            grid[step][escaped] = decoded = model.order0_ids_at(
                decoder.range[escaped], decoder.code[escaped]
            )
            decoder.narrow(
                *model.order0_share(decoder.range[escaped], decoded), escaped
            )
    ids = _transpose_blocked(grid).ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the checksum of a block's ids does not match")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return -(-n_ids // n_lanes), n_lanes


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Transpose in blocks of rows, since copying whole columns would thrash the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _STRIP_ROWS):
        transposed[:, start : start + _STRIP_ROWS] = matrix[
            start : start + _STRIP_ROWS
        ].T
    return transposed


def _gather_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather at indices known to be valid; skipping bounds checks lets memory reads overlap."""
    return table.take(indices, mode="wrap")


class _ProbabilityModel:
    """Divides each lane's range into intervals for the possible next ids.

    Counts are stored in a sorted table of *pairs* of adjacent ids (bigrams), each assigned a
    contiguous run of slots. Every id also has an escape pair, whose second id is ``id_bound``. It
    holds the order-0 mass of the ids not yet seen after that id; a second coding step then
    identifies which one occurred.
    """

    def __init__(self, grid: np.ndarray, id_bound: int) -> None:
        self._grid, self._bound = grid, id_bound
        self._key_type = np.uint32 if id_bound < 2**16 else np.uint64
        self._trials = np.full(_STREAKS, 8)
        self._credit = np.arange(_STREAKS) << _WEIGHT_BITS
        self._weights = self._credit // self._trials
        self._keys = self._key(np.arange(id_bound), id_bound)
        self._counts = np.ones(id_bound, np.int64)
        self._uncounted = 0
        # Per pair: its most recent successor pair, and how many consecutive times it followed.
        self._order2 = np.zeros(id_bound, np.int32)
        self._last_pairs = np.zeros(grid.shape[1], np.int64)

    def predict(self, step: int, ranges: np.ndarray) -> None:
        """Mix the three model orders for this step, using only earlier rows of the grid."""
        if step in _EARLY_COUNTS or step % _STEPS_PER_COUNT == 0:
            self._count_up_to(step)
            self._share_out()
        self._context = (
            self._grid[step - 1].astype(np.int64) if step else np.zeros_like(ranges)
        )
        order2_state = _gather_unchecked(self._order2, self._last_pairs).astype(
            np.int64
        )
        self._guess, self._streak = order2_state >> _STREAK_BITS, order2_state & (
            _STREAKS - 1
        )
        self._bonus = (ranges >> _WEIGHT_BITS) * _gather_unchecked(
            self._weights, self._streak
        )
        remaining = (ranges - self._bonus).astype(np.float64)
        self._unit = (
            remaining * _gather_unchecked(self._slot_shares, self._context)
        ).astype(np.int64)

    def pairs_ending_in(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair that encodes each lane's next id, and the lanes that need an escape."""
        if self._by_hash is None:
            self._by_hash = np.zeros(1 << (4 * len(self._keys)).bit_length(), np.int32)
            for min_width in (1, 4, 32):
                selected = np.flatnonzero((self._widths >= min_width) & self._is_seen)
                self._by_hash[self._hash(self._keys[selected])] = selected
        keys = self._key(self._context, ids)
        pairs = _gather_unchecked(self._by_hash, self._hash(keys)).astype(np.int64)
        hash_misses = (_gather_unchecked(self._keys, pairs) != keys).nonzero()[0]
        positions = self._keys.searchsorted(keys[hash_misses])
        pairs[hash_misses] = positions
        escaped = hash_misses[self._keys[positions] != keys[hash_misses]]
        pairs[escaped] = self._escapes.take(self._context[escaped])
        return pairs, escaped

    def pairs_at(self, codes: np.ndarray) -> np.ndarray:
        """Decode each lane's code to the pair whose interval contains it."""
        if self._by_slot is None:
            self._by_slot = np.repeat(
                np.arange(len(self._keys), dtype=np.int32), self._widths
            )
        predicted_starts = (
            _gather_unchecked(self._spans, self._guess) >> _WORD_BITS
        ) * self._unit
        adjusted_codes = np.minimum(
            np.maximum(predicted_starts, codes - self._bonus), codes
        )
        slots = adjusted_codes.view(np.uint64) // self._unit.view(np.uint64)
        indices = _gather_unchecked(self._first_slots, self._context) + slots.view(
            np.int64
        )
        return _gather_unchecked(self._by_slot, indices).astype(np.int64)

    def observe(
        self, pairs: np.ndarray, escaped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed pairs and return their interval starts and widths."""
        spans = _gather_unchecked(self._spans, pairs)
        starts = (spans >> _WORD_BITS) * self._unit + self._bonus * (
            self._guess < pairs
        )
        widths = (spans & _WORD_MASK) * self._unit
        hits = (self._guess == pairs).nonzero()[0]
        bonus = _gather_unchecked(self._bonus, hits)
        streaks = _gather_unchecked(self._streak, hits)
        widths[hits] = hit_widths = _gather_unchecked(widths, hits) + bonus

        np.add.at(self._credit, streaks, bonus // ((hit_widths >> _WEIGHT_BITS) + 1))
        self._trials += np.bincount(self._streak, minlength=_STREAKS)
        self._weights = np.minimum(self._credit // self._trials + 1, _MAX_WEIGHT)
        order2_state = pairs.astype(np.int32) * _STREAKS + 1
        order2_state[hits] = _gather_unchecked(order2_state, hits) + np.minimum(
            streaks, _STREAKS - 2
        )
        self._order2[self._last_pairs] = order2_state
        # An escape leaves no previous pair, so use pair 0 as a sentinel that never predicts.
        self._last_pairs = pairs
        self._last_pairs[escaped] = self._order2[0] = 0
        return starts, widths

    def order0_share(
        self, ranges: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's order-0 interval, used after an escape."""
        unit = ranges // self._below[-1]
        return self._below.take(ids) * unit, self._order0.take(ids) * unit

    def order0_ids_at(self, ranges: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the ids whose order-0 intervals contain ``codes``, used after an escape."""
        if self._by_mass is None:
            ids = np.arange(self._bound + 1, dtype=np.min_scalar_type(self._bound))
            self._by_mass = np.repeat(ids, self._order0)
        return self._by_mass.take(codes // (ranges // self._below[-1]))

    def _count_up_to(self, step: int) -> None:
        """Merge pairs seen since the last update into the table. Decay never creates singletons."""
        if step > _STEPS_PER_COUNT:
            self._counts = np.maximum(self._counts >> 1, np.minimum(self._counts, 2))
        pending_rows, self._uncounted = self._grid[self._uncounted : step], max(
            step - 1, 0
        )
        keys, counts = np.unique(
            self._key(pending_rows[:-1], pending_rows[1:]), return_counts=True
        )
        positions = self._keys.searchsorted(keys)
        is_new = self._keys[positions] != keys
        insertion_points = positions[is_new]
        is_old = np.ones(len(self._keys) + len(insertion_points), bool)
        is_old[
            inserted_indices := insertion_points + np.arange(len(insertion_points))
        ] = False
        shifted_indices = np.flatnonzero(is_old)

        def merge_entries(old: np.ndarray, new: np.ndarray | int) -> np.ndarray:
            table = np.empty(len(is_old), old.dtype)
            table[shifted_indices], table[inserted_indices] = old, new
            return table

        self._counts[positions[~is_new]] += counts[~is_new]
        self._counts = merge_entries(self._counts, counts[is_new])
        self._keys = merge_entries(self._keys, keys[is_new])
        # Pair 0 doubles as the "no pair" sentinel, so its index must not change.
        index_map = shifted_indices.astype(np.int32)
        index_map[0] = 0
        predictions = _gather_unchecked(index_map, self._order2 >> _STREAK_BITS)
        self._order2 = merge_entries(
            predictions << _STREAK_BITS | self._order2 & (_STREAKS - 1), 0
        )
        self._last_pairs = index_map.take(self._last_pairs)

    def _share_out(self) -> None:
        widths = self._counts.copy()
        self.second_ids = self._keys - self._keys // (self._bound + 1) * (
            self._bound + 1
        )
        self._is_seen = self.second_ids < self._bound
        self._escapes = np.flatnonzero(~self._is_seen)
        context_starts = np.concatenate([[0], self._escapes[:-1] + 1])
        context_sizes = self._escapes + 1 - context_starts

        self._order0 = order0 = np.append(np.add.reduceat(widths, context_starts), 0)
        self._below = np.cumsum(order0) - order0
        n_singletons = np.add.reduceat(widths == 1, context_starts, dtype=np.int64)
        pseudocounts = np.repeat(n_singletons, context_sizes) * order0.take(
            self.second_ids
        )
        pseudocounts //= self._below[-1]
        widths += pseudocounts
        widths[self._escapes] = np.maximum(
            n_singletons - np.add.reduceat(pseudocounts, context_starts), 1
        )

        starts = np.cumsum(widths) - widths
        self._widths, self._first_slots = widths, starts[context_starts]
        self._spans = (
            starts - np.repeat(self._first_slots, context_sizes)
        ) << _WORD_BITS | widths
        # Scale down slightly so that rounding never allocates more than the available range.
        self._slot_shares = (1 - 2**-48) / np.add.reduceat(widths, context_starts)
        self._by_hash = self._by_slot = self._by_mass = None

    def _key(self, first_ids: np.ndarray, second_ids: np.ndarray | int) -> np.ndarray:
        return (
            first_ids.astype(self._key_type, copy=False) * (self._bound + 1)
            + second_ids
        )

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint32, copy=False) * 0x9E3779B1
        return hashes >> (33 - len(self._by_hash).bit_length())


class _RangeEncoder:
    """Encodes each lane as one multi-word integer: the sum of its interval starts."""

    def __init__(self, n_lanes: int) -> None:
        self.range = np.full(n_lanes, _FULL_RANGE)
        self._low = np.zeros(n_lanes, np.int64)
        self._place = np.zeros(n_lanes, np.int64)
        self._terms = []

    def narrow(
        self,
        starts: np.ndarray,
        widths: np.ndarray,
        lanes: np.ndarray | slice = np.s_[:],
    ) -> None:
        """Narrow the ranges to the given intervals, renormalizing by one word on underflow."""
        self._low[lanes] += starts
        self.range[lanes] = widths
        underflow = (self.range < _MIN_RANGE).nonzero()[0]
        self._terms.append((underflow, self._place[underflow], self._low[underflow]))
        self._low[underflow] = 0
        self._place[underflow] += 1
        self.range[underflow] <<= _WORD_BITS

    def finish(self) -> bytes:
        """Propagate all carries and serialize the lanes' word counts and words."""
        self._terms.append((np.arange(len(self._low)), self._place, self._low))
        lanes, positions, terms = map(np.concatenate, zip(*self._terms, strict=True))
        word_counts = self._place + 2
        positions += (np.cumsum(word_counts) - word_counts)[lanes]
        words = np.zeros(word_counts.sum(), np.int64)
        words[positions] = terms >> _WORD_BITS
        words[positions + 1] += terms & _WORD_MASK
        overflow = np.flatnonzero(words > _WORD_MASK)
        while len(overflow):
            carries = words[overflow] >> _WORD_BITS
            words[overflow] &= _WORD_MASK
            words[overflow - 1] += carries
            overflow = overflow[words[overflow - 1] > _WORD_MASK] - 1
        return word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()


class _RangeDecoder:
    """Mirrors the encoder's ranges; ``code`` is each lane's offset within its current range."""

    def __init__(self, data: bytes, n_lanes: int) -> None:
        word_counts = np.frombuffer(data, "<u2", n_lanes).astype(np.int64)
        self._words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.int64)
        self._next = np.cumsum(word_counts) - word_counts + 2
        self.code = (
            self._words[self._next - 2] << _WORD_BITS | self._words[self._next - 1]
        )
        self.range = np.full(n_lanes, _FULL_RANGE)

    def narrow(
        self,
        starts: np.ndarray,
        widths: np.ndarray,
        lanes: np.ndarray | slice = np.s_[:],
    ) -> None:
        """Narrow the ranges to the given intervals, reading another word on underflow."""
        self.code[lanes] -= starts
        self.range[lanes] = widths
        underflow = (self.range < _MIN_RANGE).nonzero()[0]
        positions = self._next[underflow]
        self.code[underflow] = (
            self.code[underflow] << _WORD_BITS | self._words[positions]
        )
        self._next[underflow] = positions + 1
        self.range[underflow] <<= _WORD_BITS
