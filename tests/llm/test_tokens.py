"""Tests for tokenization, packing and token files against reference implementations."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from mulescope.llm import queries
from mulescope.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from mulescope.llm.range_coder import CorruptBlockError, decode_block, encode_block
from mulescope.llm.token_files import read_token_files, write_token_files
from mulescope.llm.tokenizing import Vocabulary, WordCache, portion_sized_batches
from tests.llm.corpus import prose, make_texts_df

WORD_BPE = Vocabulary.load("word_bpe_49k.json", end_id=1)
BYTE_BPE = Vocabulary.load("byte_bpe_50k.json", end_id=0)

FRAGMENTS = [
    *" \n\t\r.,!?:;'aZ9é帳Σİ\x00\x1c\x85",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "🏦",
]
FRAGMENTS += ["\N{NO-BREAK SPACE}", "\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}"]

EDGE_CASE_ROWS = [
    (5, None),
    (-3, ""),
    (7, " \n "),
    (8, "twice"),
    (8, "twice"),
    (None, "no id"),
]
EDGE_CASE_ROWS += [(9, prose(20_000, 0))] + [
    (10 + n, prose(n % 40, n)) for n in range(120)
]


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def gapless_loads(pieces: list) -> list[int]:
    loads = []
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in sequence])
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        loads.append(sum(lengths))
    return sorted(loads)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def encoders(request):
    return WordCache(request.param.definition), Tokenizer.from_str(
        request.param.definition
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8)
)
@example(["\n\n<|endoftext|>", "a  ", "b"])
def test_word_cache_matches_full_text_tokenization(encoders, texts):
    cache, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert cache.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected


def test_word_cache_handles_unicode_noncharacters(encoders):
    cache, tokenizer = encoders
    text = " a".join(map(chr, range(0xFDD0, 0xFDF0)))
    assert cache.encode(pa.array([text])).values.tolist() == tokenizer.encode(text).ids


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_str(BYTE_BPE.definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one, two.\nthree", "", "four"]
    actual = (
        WordCache(tokenizer.to_str()).encode(pa.array(texts)).to_lists().to_pylist()
    )
    assert actual == [tokenizer.encode(text).ids for text in texts]


def test_limits_arrow_batch_size_without_changing_session_conf(spark):
    def count_batches() -> int:
        df = spark.range(0, 30, numPartitions=1).selectExpr(
            "repeat('x', 1000000 + int(id)) text"
        )
        first_rows_df = df.mapInArrow(
            lambda batches: (b.slice(0, 1) for b in batches), df.schema
        )
        return first_rows_df.count()

    original_conf = spark.conf.getAll
    with portion_sized_batches(spark):
        assert count_batches() == 4 and spark.conf.getAll == original_conf
    assert count_batches() == 1


@given(st.lists(st.integers(1, 20), max_size=80))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    loads, ranks = Counter(), []
    for length, first_rank, end_rank, seq_id, per_seq, offset in plan_slots(
        Counter(lengths), 20
    ):
        for i in range(end_rank - first_rank):
            assert loads[seq_id + i // per_seq] == offset + i % per_seq * length
            loads[seq_id + i // per_seq] += length
            ranks.append((length, first_rank + i))
    assert sorted(loads.values()) == best_fit_loads(lengths, 20)
    assert sorted(ranks) == [
        (n, r) for n, c in sorted(Counter(lengths).items()) for r in range(c)
    ]


def test_slot_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 20_000


def test_splits_packs_and_assembles_edge_case_rows(spark):
    packed_df = pack_pieces(
        tokenize_and_split(make_texts_df(spark, EDGE_CASE_ROWS), WORD_BPE, 64), 64
    )
    pieces = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 64,
            start,
            min(len(ids) - start, 64),
            as_bytes(ids[start : start + 64]),
        )
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS, encode_texts(WORD_BPE, [text for _, text in EDGE_CASE_ROWS])
        )
        for start in range(0, len(ids), 64)
    ]
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    assert gapless_loads(pieces) == best_fit_loads(
        [piece.length for piece in pieces], 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_skewed_length_is_ranked_across_partitions(spark, uncoalesced):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "0 AS piece", "0L AS start", "8L length"
    )
    packed_df = pack_pieces(df, 64, carry=()).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = packed_df.collect()
    assert gapless_loads(rows) == [64] * 500
    assert max(Counter(row.task for row in rows).values()) < 1300


@settings(deadline=None, max_examples=30)
@given(
    st.sampled_from([1, 3, 300, 65_535, 65_536, 200_000]),
    st.integers(1, 2500),
    st.integers(1, 60),
)
def test_block_round_trip_is_lossless(vocab_size, count, period):
    rng = np.random.default_rng(count)
    ids = np.resize(rng.integers(0, vocab_size, period, np.uint32), count)
    ids[rng.integers(0, count, count // 5)] = vocab_size - 1
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize(("order", "most_bits"), [(0, 2.2), (1, 1.3), (2, 1.0)])
def test_each_context_order_meets_compression_target(order, most_bits):
    rng = random.Random(0)
    next_token = [
        lambda ids: rng.choice([5, 900, 7_000, 40_000]),
        lambda ids: (3 * ids[-1] + rng.randrange(2)) % 64,
        lambda ids: (ids[-2] + ids[-1] + (rng.random() < 0.01)) % 16,
    ][order]
    ids = [5, 5]
    while len(ids) < 200_000:
        ids.append(next_token(ids))
    block = encode_block(np.array(ids, np.uint32))
    assert 8 * len(block) / len(ids) < most_bits and decode_block(block).tolist() == ids


@pytest.mark.parametrize("seed", range(3))
def test_block_round_trip_with_long_tail_of_unseen_bigrams(seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(5_000).astype(np.uint32)[rng.zipf(1.3, 200_000) % 5_000]
    ids[::300] = 0
    assert (decode_block(encode_block(ids)) == ids).all()


def test_model_adapts_to_distribution_shift_late_in_lane():
    lanes = np.random.default_rng(0).integers(0, 4, (200, 1024), np.uint32)
    lanes[:, 620:] += 40_000
    block = encode_block(lanes.ravel())
    # Each token has 2 bits of entropy, but an unseen token costs over 30 bits to encode.
    assert (
        8 * len(block) / lanes.size < 3 and (decode_block(block) == lanes.ravel()).all()
    )


def test_decode_rejects_truncated_or_corrupted_block():
    block = encode_block(np.arange(40, dtype=np.uint32))
    for pos in range(len(block)):
        for corrupted in (
            block[:pos],
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_token_files_store_edge_cases_in_doc_id_order_and_detect_corruption(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        make_texts_df(spark, EDGE_CASE_ROWS[::-1]), BYTE_BPE, path, block_ids=20_000
    )
    doc_ids, texts = zip(
        *sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    )
    ids = encode_texts(BYTE_BPE, texts)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(as_bytes, ids)
    )
    assert sorted(
        read_token_files(spark, path).collect(), key=lambda r: r.start
    ) == list(expected)

    segments_df = spark.read.parquet(path)
    assert segments_df.filter("size(blocks) > 1").count() == 1
    truncate_expr = (
        "transform(blocks, block -> substr(block, 1, length(block) - 4)) AS blocks"
    )
    segments_df.selectExpr(*segments_df.columns[:-1], truncate_expr).write.parquet(
        corrupt_path
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, corrupt_path).collect()


def test_empty_input_produces_no_pieces_or_documents(spark, tmp_path):
    assert (
        pack_pieces(tokenize_and_split(make_texts_df(spark, []), WORD_BPE)).collect()
        == []
    )
    write_token_files(make_texts_df(spark, []), BYTE_BPE, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_query_checksums_match_reference_tokenizer(spark, samples):
    input_dir = samples / "sf0.001"
    docs = pq.read_table(input_dir / "documents.parquet").sort_by("doc_id").to_pydict()
    ids = encode_texts(BYTE_BPE, docs["text"])
    checksums = [zlib.crc32(as_bytes(token_ids)) for token_ids in ids]
    expected = zip(
        docs["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert sorted(queries.token_file_index(spark, str(input_dir)).collect()) == list(
        expected
    )

    pieces = queries.packed_pieces(spark, str(input_dir)).collect()
    assert sorted((piece.doc_id, piece.start, piece.ids_crc32) for piece in pieces) == [
        (doc_id, start, zlib.crc32(as_bytes(token_ids[start : start + 4096])))
        for doc_id, token_ids in zip(
            docs["doc_id"], encode_texts(WORD_BPE, docs["text"])
        )
        for start in range(0, len(token_ids), 4096)
    ]
    assert gapless_loads(pieces) == best_fit_loads(
        [piece.length for piece in pieces], 4096
    )
