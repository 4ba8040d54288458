"""Merkle tree manifests with a root hash for the dataset and an inclusion proof for each row.

Each group has its own tree with rows as leaves, and the group roots (subroots) are the leaves of a
top-level tree. Nodes are SHA-256 hashes of their children's lowercase hex digests. Document text is
read once and never shuffled, and groups of any size are distributed across tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns
from mulescope.llm.time_forward import NODES_PER_BLOCK, PROOF_TYPE, MerkleForest
from mulescope.plans.ordering import row_numbers
from mulescope.plans.scratch import materialize, materialize_with_metric
from mulescope.plans.skew import lookup_join
from mulescope.sources.store import Store, Transaction

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """A Merkle ``root`` (None for an empty dataset) and a DataFrame with one entry per row."""

    root: str | None
    entries: DataFrame

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved manifest from the store."""
        return cls(store.note("manifest_root"), store.read("manifest"))

    def save(self, transaction: Transaction) -> None:
        """Write the entries and root hash in the same transaction."""
        transaction.replace("manifest", self.entries)
        transaction.set_note("manifest_root", self.root)


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in prefixed]), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Compute the root from a leaf and proof. It matches the manifest only if the row is intact."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash a proof's sibling digests, ordered from leaf to root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key_col: str = "doc_id",
    group_col: str = "lang",
    carry: Sequence[str] = (),
    fan_out: int = 2,
    block_nodes: int = NODES_PER_BLOCK,
) -> Manifest:
    """Build a manifest with each row's key, ``carry`` columns, ``leaf``, ``subroot`` and ``proof``.

    Leaves within a group are sorted by key (nulls first), then by digest. Subroots are sorted by
    the UTF-8 bytes of the group value (null first). Each level is hashed in chunks of ``fan_out``
    nodes until one node remains. A partial final chunk is hashed too, even if it has only one node.
    Proofs cover the full path to the dataset root.

    Nulls and empty strings hash differently, text is never truncated, and duplicate rows each get a
    leaf. Other columns are ignored regardless of name. Empty input produces no entries.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for at least two children")
    payload = F.struct(*dict.fromkeys([key_col, *carry])).alias("own")
    group_key = F.coalesce(
        F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")
    ).alias("group")
    hashed_df = materialize(
        df.select(group_key, leaf_digest(fields).alias("digest"), payload)
    )
    ranked_df = materialize(
        row_numbers(hashed_df, ["group", f"own.{key_col}", "digest"], "number")
    )

    # Use the first leaf's row number as the tree ID to preserve group order.
    group_stats_df, (num_trees, max_width) = materialize_with_metric(
        ranked_df.groupBy("group").agg(
            F.min("number").alias("tree"), F.count("*").alias("width")
        ),
        F.array(F.count("*"), F.coalesce(F.max("width"), F.lit(0))),
    )
    leaves_df = lookup_join(ranked_df, group_stats_df, "group").selectExpr(
        "tree", "width", "number - tree AS index", "digest", "own"
    )
    group_trees = MerkleForest.sweep(leaves_df, max_width, fan_out, block_nodes)

    subroots_df = row_numbers(group_trees.roots, ["tree"], "number").selectExpr(
        "tree AS subtree",
        "0L AS tree",
        f"{num_trees}L AS width",
        "number - 1 AS index",
        "digest",
    )
    top_tree = MerkleForest.sweep(
        materialize(subroots_df), num_trees, fan_out, block_nodes
    )
    root_df = top_tree.roots.selectExpr(
        "tree", "digest AS root", f"array()::{PROOF_TYPE} AS proof"
    )
    subroot_proofs_df = top_tree.proofs(root_df).selectExpr(
        "subtree AS tree", "digest AS root", "proof"
    )
    entries_df = group_trees.proofs(subroot_proofs_df).selectExpr(
        "own.*", "digest AS leaf", "root AS subroot", "proof"
    )
    return Manifest(top_tree.roots.first().digest if num_trees else None, entries_df)


def audit_copy(
    df: DataFrame,
    manifest: Manifest,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key_col: str = "doc_id",
) -> DataFrame:
    """Count a dataset copy's ``intact``, ``altered``, ``missing`` and ``added`` rows per key.

    Only the manifest root is trusted. Entries with invalid proofs are counted as ``unproven`` and
    validate no rows, and duplicate entries validate only one row. Deleting both a row and its entry
    can only be detected by rebuilding the manifest and comparing roots.

    Rows are hashed map-side and then only counted, so a key can have any number of rows. Null is a
    valid key. Either input may be empty, and other columns are ignored.
    """
    is_proven = F.coalesce(
        compute_root_from_proof(F.col("leaf")) == F.lit(manifest.root), F.lit(False)
    )
    leaf_path = F.transform("proof", lambda step: F.length(step.before))
    expected_df = manifest.entries.select(
        F.col(key_col).alias("key"),
        "leaf",
        leaf_path.alias("place"),
        is_proven.alias("is_proven"),
    ).distinct()
    actual_df = df.select(
        F.col(key_col).alias("key"), leaf_digest(fields).alias("leaf")
    )
    leaf_aggs = {
        "found": "count_if(is_proven IS NULL)",
        "expected": "count_if(is_proven)",
        "unproven": "count_if(NOT is_proven)",
    }
    key_aggs = {name: f"sum({name})" for name in leaf_aggs} | {
        "intact": "sum(least(found, expected))"
    }
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy("key", "leaf")
        .agg(*formulas_to_columns(leaf_aggs))
        .groupBy("key")
        .agg(*formulas_to_columns(key_aggs))
        .selectExpr(
            f"key AS `{key_col}`",
            "intact",
            "least(found, expected) - intact AS altered",
            "greatest(expected - found, 0) AS missing",
            "greatest(found - expected, 0) AS added",
            "unproven",
        )
    )
