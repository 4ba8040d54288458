"""Test the Merkle manifest against in-memory reference trees built level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mulescope.llm import manifest
from mulescope.sources.store import Store
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, table, with_clashing_columns

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "", "", 0),
    (-3, "ünï😀" * 200_000, "é", "-", -1),
    (None, "no id", "en", "a", 5),
    (4, "twice", "en", "a", 5),
    (4, "twice", "en", "a", 5),
    (4, "same id", "en", "b", 7),
    (5, "-", "Z", "1:-", 1),
    (6, "beyond the basic plane", "😀", "a", 1),
    (7, "the end of the basic plane", "￿", "a", 1),
    (8, "no language either", None, "a", 1),
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields]
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf, proof in enumerate(proofs):
            chunk_idx, pos = divmod(leaf // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(chunks[chunk_idx][:pos]),
                    "".join(chunks[chunk_idx][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*chunk) for chunk in chunks
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force_manifest(
    rows: list[tuple], fan_out: int = 2
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (doc_id, leaf, subroot, proof) tuple for each row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    ):
        groups[row[2] is not None, (row[2] or "").encode()].append(
            (row[0], compute_leaf_hash(row))
        )
    sorted_groups = [groups[key] for key in sorted(groups)]
    trees = [
        build_merkle_tree([leaf for _, leaf in group], fan_out)
        for group in sorted_groups
    ]
    root, suffixes = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return root, [
        (*member, subroot, proof + suffix)
        for group, (subroot, proofs), suffix in zip(
            sorted_groups, trees, suffixes, strict=True
        )
        for member, proof in zip(group, proofs, strict=True)
    ]


@pytest.mark.parametrize(("fan_out", "block_nodes"), [(2, 1024), (2, 4), (3, 9)])
def test_root_and_proofs_match_reference_tree(spark, uncoalesced, fan_out, block_nodes):
    sizes = {"en": 33, "de": 16, "fr": 17, "es": 2}
    rows = [
        (9 * n - 50, f"text {n}", lang, "s", n)
        for lang in sizes
        for n in range(sizes[lang])
    ]
    docs = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + EDGE_CASE_ROWS)
    ).repartition(5)
    docs = docs.withColumns(
        dict.fromkeys(["group", "digest", "own", "tree", "leaf"], F.lit(0))
    )
    root, entries = manifest.build_manifest(
        docs, fan_out=fan_out, block_nodes=block_nodes
    )
    expected_root, expected = brute_force_manifest(rows + EDGE_CASE_ROWS, fan_out)
    actual_df = entries.select(
        "*", manifest.compute_root_from_proof(F.col("leaf")), manifest.proof_digest()
    )
    assert root == expected_root
    assert_same_rows(
        [
            (*row[:3], list(map(tuple, row.proof)), *row[4:])
            for row in actual_df.collect()
        ],
        [(*entry, root, digest(*map("".join, entry[3]))) for entry in expected],
    )


def test_proof_fails_only_for_modified_row(spark):
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(n, f"text {n}", "en", "s", 6) for n in range(9)]
    )
    root, entries = manifest.build_manifest(docs)
    # Deliberately modify one document's text.
    modified_df = docs.withColumn("text", F.replace("text", F.lit("4"), F.lit("x")))
    is_invalid = manifest.compute_root_from_proof(manifest.leaf_digest()) != root
    assert [
        row.doc_id
        for row in modified_df.join(entries, "doc_id").filter(is_invalid).collect()
    ] == [4]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    root, entries = manifest.build_manifest(
        table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS[:1]), carry=["source"]
    )
    assert entries.collect() == [
        (1, None, root, root, [])
    ] and root == compute_leaf_hash(EDGE_CASE_ROWS[0])
    root, entries = manifest.build_manifest(table(spark, DOCUMENTS_SCHEMA, []))
    assert root is None and entries.collect() == []


def test_audit_reports_all_differences_from_saved_manifest(spark, tmp_path):
    def run_audit(rows: list[tuple], baseline: manifest.Manifest) -> dict:
        audit_df = manifest.audit_copy(
            with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows)), baseline
        )
        statuses = audit_df.columns[1:]
        return {
            row.doc_id: {k: row[k] for k in statuses if row[k]}
            for row in audit_df.collect()
        }

    with Store(spark, str(tmp_path)).transaction() as transaction:
        manifest.build_manifest(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)).save(
            transaction
        )
    saved = manifest.Manifest.load(Store(spark, str(tmp_path)))
    intact = {row[0]: {"intact": 1} for row in EDGE_CASE_ROWS} | {4: {"intact": 3}}
    assert run_audit(EDGE_CASE_ROWS, saved) == intact
    assert run_audit([], saved) == {
        key: {"missing": n["intact"]} for key, n in intact.items()
    }

    # Deliberately corrupt the copy, then forge manifest entries to mask two of the changes.
    edited = (7, "edited", "en", "a", 1)
    corrupted_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (2, 4, 5, 7)]
    corrupted_rows += [
        (2, None, "", "", 0),
        EDGE_CASE_ROWS[4],
        edited,
        EDGE_CASE_ROWS[-1],
        (9, "new", "en", "a", 3),
    ]
    forged = saved.entries.withColumn(
        "leaf", F.expr(f"if(doc_id = 7, '{compute_leaf_hash(edited)}', leaf)")
    )
    forged = saved._replace(entries=forged.union(forged.filter("doc_id = 8")))
    assert run_audit(corrupted_rows, forged) == intact | {
        2: {"altered": 1},
        4: {"intact": 1, "missing": 2},
        5: {"missing": 1},
        7: {"added": 1, "unproven": 1},
        8: {"intact": 1, "added": 1},
        9: {"added": 1},
    }
    assert run_audit(
        EDGE_CASE_ROWS[:1], manifest.Manifest(None, saved.entries.limit(0))
    ) == {1: {"added": 1}}
