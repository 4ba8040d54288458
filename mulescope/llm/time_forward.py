"""Merkle trees computed with time-forward processing.

Each node is labelled by its tree, level and index, and the labels form a topological order. In the
forward pass, each node sends its digest to its parent's label, and a priority queue delivers the
messages in label order. In the backward pass, each node sends every child that child's sibling
digests, prepended to the proof suffix the node itself received. No random access to nodes is
needed. See Chiang et al., "External-Memory Graph Algorithms", SODA 1995.

The priority queue uses external storage. Levels are grouped into *bands*, and within a band the
descendants of one ancestor form a *block* of bounded size. Messages between bands are materialized
in a table and sorted by label in a Spark shuffle. Only the current block's messages are held in an
in-memory heap, so all blocks in a band run in parallel, and a trillion leaves need four bands.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mulescope.llm.tasks import find_group_boundaries, rebatch_by_group
from mulescope.plans.scratch import materialize

# One entry per level, from the leaf up: the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<before string, after string>>"

NODES_PER_BLOCK = 1024

NodeLabel = tuple[int, int]


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees after the forward pass. ``queues`` holds each band's input, then the roots.

    Each message contains its ``tree``, the ``width`` of the sender's level, the sender's ``index``
    within that level, and its ``digest``.
    """

    queues: Sequence[DataFrame]
    fan_out: int
    band_levels: int

    @classmethod
    def sweep(
        cls, leaves: DataFrame, max_leaves: int, fan_out: int, nodes_per_block: int
    ) -> Self:
        """Build the trees bottom-up by hashing groups of up to ``fan_out`` consecutive nodes.

        ``leaves`` holds the initial messages and is read twice. No tree may exceed ``max_leaves``.
        """
        band_levels = 1
        while fan_out ** (band_levels + 1) <= nodes_per_block:
            band_levels += 1
        block_size = fan_out**band_levels
        queues = [leaves]

        def propagate_digest(block: pa.RecordBatch) -> dict:
            tree, width, index = (
                block[name][0].as_py() for name in ("tree", "width", "index")
            )
            height = _height_in_band(width, fan_out, band_levels)
            digest = _compute_block_digests(
                block["digest"].to_pylist(), fan_out, height
            )[height, 0]
            block_root = {
                "tree": tree,
                "width": -(-width // block_size),
                "index": index // block_size,
            }
            return {name: [value] for name, value in block_root.items()} | {
                "digest": [digest]
            }

        while max_leaves > block_size ** (len(queues) - 1):
            messages = queues[-1].select("tree", "width", "index", "digest")
            blocks = messages.withColumn("block", F.expr(f"index div {block_size}"))
            queues.append(
                materialize(
                    _sort_and_map_blocks(blocks, propagate_digest, messages.schema)
                )
            )
        return cls(queues, fan_out, band_levels)

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``tree``. In a single-leaf tree, the leaf is the root."""
        return self.queues[-1].select("tree", "digest")

    def proofs(self, suffixes: DataFrame) -> DataFrame:
        """Return the leaves with all their columns, plus the tree ``root`` and inclusion ``proof``.

        ``suffixes`` provides the ``root`` of each ``tree`` and the ``proof`` steps above that tree.
        """
        fan_out = self.fan_out
        band_levels = self.band_levels

        def propagate_proofs(block: pa.RecordBatch) -> dict:
            [suffix_row], nodes = block.slice(0, 1).to_pylist(), block.slice(1)
            height = _height_in_band(nodes["width"][0].as_py(), fan_out, band_levels)
            digests = _compute_block_digests(
                nodes["digest"].to_pylist(), fan_out, height
            )
            proofs = _compute_block_proofs(
                digests, fan_out, height, suffix_row["proof"]
            )
            node_columns = dict(zip(nodes.schema.names, nodes.columns, strict=True))
            return node_columns | {
                "root": [suffix_row["root"]] * len(nodes),
                "proof": proofs,
            }

        block_suffixes = suffixes.selectExpr("tree", "0L AS block", "root", "proof")
        for band in reversed(range(max(len(self.queues) - 1, 1))):
            nodes = self.queues[band].withColumn(
                "block", F.expr(f"index div {fan_out**band_levels}")
            )
            # A suffix row has a null index, so it sorts before the nodes in its block.
            messages = nodes.unionByName(block_suffixes, allowMissingColumns=True)
            node_proofs = _sort_and_map_blocks(
                messages, propagate_proofs, messages.drop("block").schema
            )
            if band:
                block_suffixes = materialize(
                    node_proofs.selectExpr("tree", "index AS block", "root", "proof")
                )
        return node_proofs


def _sort_and_map_blocks(
    messages: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: StructType
) -> DataFrame:
    """Sort the messages by label and apply ``func`` to one block at a time."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["tree", "block"]):
            bounds = find_group_boundaries(
                batch["tree"].to_numpy(), batch["block"].to_numpy()
            )
            for start, end in pairwise(bounds):
                yield pa.record_batch(
                    func(batch.slice(start, end - start)), schema=arrow_schema
                )

    sorted_messages = messages.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "index"
    )
    return sorted_messages.mapInArrow(process_batches, schema)


def _height_in_band(width: int, fan_out: int, band_levels: int) -> int:
    """Return a tree's height within a band, given ``width`` nodes at the band's lowest level."""
    return sum(fan_out**level < width for level in range(band_levels))


def _compute_block_digests(
    leaves: Iterable[str], fan_out: int, height: int
) -> dict[NodeLabel, str]:
    """Compute the digest of every node in a block, keyed by block-local level and index."""
    digests, queue = {}, []

    def emit_digest(level: int, index: int, digest: str) -> None:
        digests[level, index] = digest
        if level < height:
            heapq.heappush(queue, ((level + 1, index // fan_out), index, digest))

    for index, digest in enumerate(leaves):
        emit_digest(0, index, digest)
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[-1])
        emit_digest(*label, sha256("".join(children).encode()).hexdigest())
    return digests


def _compute_block_proofs(
    digests: dict[NodeLabel, str], fan_out: int, height: int, suffix: list[dict]
) -> list:
    """Compute the proofs of a block's leaves, in index order, from the proof of its root."""
    queue = [(-height, 0, [tuple(step.values()) for step in suffix])]
    proofs = []
    while queue:
        negated_level, negated_index, proof = heapq.heappop(queue)
        if not negated_level:
            proofs.append(proof)
            continue
        child_level, start = -negated_level - 1, -negated_index * fan_out
        children = [
            digests[child_level, i]
            for i in range(start, start + fan_out)
            if (child_level, i) in digests
        ]
        for offset in range(len(children)):
            siblings = "".join(children[:offset]), "".join(children[offset + 1 :])
            heapq.heappush(queue, (-child_level, -start - offset, [siblings, *proof]))
    return proofs[::-1]
