"""Test vectorized text operations against pure Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulescope.llm.tasks import split_text_batches, rebatch_by_group
from mulescope.llm.text_arrays import (
    RaggedArray,
    hash_whitespace_tokens,
    compute_minhashes,
    mix64,
    shingles,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé. \n\t\N{NO-BREAK SPACE}", max_size=25), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_tokens_are_equal(batch):
    hashed = shingles(hash_whitespace_tokens(pa.array(["sliced off", *batch])[1:]), 3)
    pairs = set()
    for row, text in enumerate(batch):
        words = (text or "").lower().split()
        expected = [
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        pairs |= set(zip(expected, hashed.row(row).tolist(), strict=True))
        unbatched = shingles(hash_whitespace_tokens(pa.array([text], pa.string())), 3)
        assert unbatched.values.tolist() == hashed.row(row).tolist()
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({hash_ for _, hash_ in pairs})
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    tokens = mix64(np.arange(1, 200_001, dtype=np.uint64)).reshape(-1, 100)
    pairs = np.hstack([tokens[:, :90], tokens[:, 10:]]).ravel()
    signatures = compute_minhashes(
        RaggedArray.of_lengths(pairs, np.full(4000, 90)), 128, seed=0
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.1)


def test_split_text_batches_bounds_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (3, 50, 0, 4, 4, 4, 4)] + [None]}
    )
    chunks = list(split_text_batches([batch, batch.slice(0, 0)], text_bytes=10))
    assert pa.concat_batches(chunks) == batch
    assert all(sum(map(len, chunk["text"].to_pylist()[:-1])) <= 10 for chunk in chunks)


def test_rebatch_does_not_split_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched_keys == [[1], [2, 2, 2, 3], [4, 4]]
