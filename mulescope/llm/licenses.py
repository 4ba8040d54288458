"""License detection: find candidate templates with MinHash LSH, then verify them by containment.

Templates are split into *segments* of at most 8 three-word shingles. Text is scanned with a sliding
window of 16 shingles and a stride of 8, so any occurrence of a segment fits inside one window. If a
text contains a given fraction of a template, it contains at least that fraction of some segment,
which gives a lower bound on the Jaccard similarity between that segment and its window. Each
segment uses the most rows per band that still reach the target collision probability at that bound.

Windows with no template shingles cannot collide, so they are skipped before MinHashing. The index
is shipped in the task closure, and no shuffle is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mulescope.llm.license_templates import TEMPLATES
from mulescope.llm.tasks import map_texts
from mulescope.llm.text_arrays import (
    RaggedArray,
    hash_alphanumeric_tokens,
    matrix_to_ragged,
    compute_minhashes,
    mix64,
    shingles,
)
from mulescope.plans.literals import parse_arrow_schema

SHINGLE_WORDS = 3

_SEGMENT_SIZE = 8
_WINDOW_SIZE = 2 * _SEGMENT_SIZE
_NUM_HASHES = 256
_WINDOW_BATCH_SIZE = 4096
_FILTER_BITS = 20
# Maximum match length relative to the template, to allow for inserted words.
_MAX_SPAN_RATIO = 1.25

_MATCHES_SCHEMA = "matches array<struct<license: string, containment: double, first_word: long, end_word: long>>"


class LicenseMatch(NamedTuple):
    """A detected license, its word span, and the fraction of template shingles in that span."""

    license: str
    containment: float
    first_word: int
    end_word: int


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Scan each row's ``text`` and return its ``doc_id``, sorted ``licenses`` and ``matches``.

    Words are case-insensitive alphanumeric runs. Only the best span per template is considered,
    with ties going to the earliest. Matches that mostly overlap are resolved by highest
    containment, then longest span, then license name. Null or empty text has no matches. Duplicate
    rows and null IDs are preserved, empty input returns no rows, and other columns are ignored.
    """
    index = TemplateIndex(templates, min_containment, collision_probability)
    match_type = parse_arrow_schema(_MATCHES_SCHEMA).field("matches").type
    texts_df = docs_df.selectExpr("doc_id", "string(text) AS text")
    matches_df = map_texts(
        texts_df,
        lambda batch: [pa.array(index.scan(batch), match_type)],
        _MATCHES_SCHEMA,
    )
    return matches_df.selectExpr(
        "doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches"
    )


def rows_per_band(
    segment_size: int, min_containment: float, collision_probability: float
) -> int:
    """Return the largest LSH band size that meets ``collision_probability`` for a matching window."""
    min_overlap = math.ceil(min_containment * segment_size - 1e-9)
    min_jaccard = min_overlap / (_WINDOW_SIZE + segment_size - min_overlap)
    for band_size in range(_WINDOW_SIZE, 0, -1):
        if (
            1 - (1 - min_jaccard**band_size) ** (_NUM_HASHES // band_size)
            >= collision_probability
        ):
            return band_size
    raise ValueError(f"{_NUM_HASHES} hashes cannot guarantee a collision that surely")


class TemplateIndex:
    """Template shingles and an inverted index from LSH band key to template IDs."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        collision_probability: float,
    ) -> None:
        self._containment = min_containment
        self._licenses = [name for name, texts in templates.items() for _ in texts]
        all_texts = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        token_hashes = hash_alphanumeric_tokens(all_texts)
        if (token_hashes.lengths < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        self._shingles = shingles(token_hashes, SHINGLE_WORDS)
        self._band_rows = set()
        self._templates_by_key = defaultdict(set)
        for template_id, size in enumerate(self._shingles.lengths):
            for segment in np.array_split(
                self._shingles.row(template_id), -(-size // _SEGMENT_SIZE)
            ):
                band_size = rows_per_band(
                    len(set(segment)), min_containment, collision_probability
                )
                self._band_rows.add(band_size)
                for key in _compute_band_keys(
                    _compute_minhash_signatures(segment[None]), band_size
                )[0].tolist():
                    self._templates_by_key[key].add(template_id)

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the license matches for each text, ordered by start position."""
        hashes = shingles(hash_alphanumeric_tokens(texts), SHINGLE_WORDS)
        candidates = defaultdict(list)
        for row, start, template_id in self._retrieve(hashes):
            candidates[row, template_id].append(start)
        matches = [[] for _ in range(len(texts))]
        for (row, template_id), starts in candidates.items():
            match = self._verify(hashes.row(row), template_id, starts)
            if match.containment >= self._containment:
                matches[row].append(match)
        return list(map(_remove_overlapping_matches, matches))

    def _retrieve(self, hashes: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (row, window start, template ID) for each window and template sharing a band key."""
        positions = np.flatnonzero(
            _check_approximate_membership(hashes.values, self._shingles.values)
        )
        row_starts = hashes.offsets[
            np.searchsorted(hashes.offsets, positions, "right") - 1
        ]
        aligned = positions - (positions - row_starts) % _SEGMENT_SIZE
        all_starts = np.union1d(
            aligned, np.maximum(aligned - _SEGMENT_SIZE, row_starts)
        )
        indexed_keys = np.fromiter(self._templates_by_key, np.uint64)
        for batch_offset in range(0, len(all_starts), _WINDOW_BATCH_SIZE):
            starts = all_starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            rows = np.searchsorted(hashes.offsets, starts, "right") - 1
            last_pos = hashes.offsets[rows + 1, None] - 1
            windows = hashes.values[
                np.minimum(starts[:, None] + np.arange(_WINDOW_SIZE), last_pos)
            ]
            signatures = _compute_minhash_signatures(windows)
            keys = np.hstack(
                [_compute_band_keys(signatures, size) for size in self._band_rows]
            )
            key_mask = _check_approximate_membership(keys, indexed_keys)
            for window, row in enumerate(rows.tolist()):
                buckets = map(
                    self._templates_by_key.get, keys[window, key_mask[window]].tolist()
                )
                for template_id in set().union(*filter(None, buckets)):
                    yield row, starts[window] - hashes.offsets[row], template_id

    def _verify(
        self, hashes: np.ndarray, template_id: int, window_starts: list[int]
    ) -> LicenseMatch:
        """Return the span with the highest template containment near the candidate windows."""
        template = self._shingles.row(template_id)
        shingle_set = set(template.tolist())
        max_span = math.ceil(_MAX_SPAN_RATIO * len(template))
        hits = {}
        for start in window_starts:
            offset = max(start - max_span, 0)
            nearby = enumerate(
                hashes[offset : start + _WINDOW_SIZE + max_span].tolist(), offset
            )
            hits |= {pos: shingle for pos, shingle in nearby if shingle in shingle_set}
        best, last_seen = LicenseMatch(self._licenses[template_id], 0.0, 0, 0), {}
        for pos, shingle in sorted(hits.items()):
            last_seen = {
                key: idx for key, idx in last_seen.items() if idx > pos - max_span
            }
            last_seen[shingle] = pos
            if (score := len(last_seen) / len(shingle_set)) > best.containment:
                best = LicenseMatch(
                    best.license, score, min(last_seen.values()), pos + SHINGLE_WORDS
                )
        return best


def _compute_minhash_signatures(windows: np.ndarray) -> np.ndarray:
    return compute_minhashes(matrix_to_ragged(windows), _NUM_HASHES, seed=0)


def _compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    num_bands = _NUM_HASHES // band_size
    keys = mix64(np.arange(num_bands, dtype=np.uint64) + band_size * _NUM_HASHES)
    for row in range(band_size):
        keys = mix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys


def _check_approximate_membership(
    hashes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return a membership mask that may have false positives but no false negatives."""
    bitmap = np.zeros(2**_FILTER_BITS, bool)
    bitmap[members >> (64 - _FILTER_BITS)] = True
    return bitmap.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))


def _remove_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.containment, m.first_word - m.end_word, m)
    ):
        start, end = match.first_word, match.end_word
        overlaps = [
            min(end, other.end_word) - max(start, other.first_word)
            for other in selected
        ]
        if 2 * max(overlaps, default=0) <= end - start:
            selected.append(match)
    return sorted(selected, key=lambda m: (m.first_word, m.license))
