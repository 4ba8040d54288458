"""Embedding whitening, with the covariance computed from the polarisation identity.

Components are first quantized so that all sums are integers. One pass computes the mean. A second
computes exact sums of squared centred values for every dimension and every pairwise sum of
dimensions. Since ``Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b)``, differences of those variances
give all cross-covariances, and exact arithmetic avoids any loss of precision. Each task emits one
partial sum per pair of dimensions, regardless of how many rows it reads.

A vector is excluded if it is null or has a component that is null, is non-finite or overflows 64
bits when quantized. Shorter vectors are zero-padded. Duplicate rows and rows with a null id are
included, other columns are ignored, and empty input produces no components and no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.text_arrays import matrix_to_ragged
from mulescope.plans.literals import create_small_table
from mulescope.sources.store import Store, Transaction

WHITENED_SCHEMA = "vec_id long, deviation decimal(38, 0), whitened array<double>"

_DIMENSION_SCHEMA = (
    "dimension int, sum string, covariance array<double>, axes array<double>"
)
_VALUES_PER_BLOCK = 2**16
# Arbitrary-precision sums are split into digits of this many bits, which Spark adds as decimals.
_DIGIT_BITS = 62
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-12


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model: the ``count``, ``sums`` and population ``covariance`` of its input.

    Each component ``c`` is quantized to ``floor(scale * c)``. Adding a constant offset to that
    would change only the sums, since everything else is centred exactly.

    The columns of ``axes`` are unit eigenvectors in descending order of ``variances``, each with
    its largest-magnitude entry positive. Zero-variance directions cannot be whitened and are
    dropped. Equal variances get an arbitrary but deterministic orthonormal eigenspace basis.
    """

    scale: int
    count: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, embeddings: DataFrame, components: int | None = None, scale: int = 1024
    ) -> Self:
        """Fit on all rows of ``vec_id`` and ``embedding``, keeping the top ``components`` axes."""
        points = _quantize_vectors(embeddings, scale)
        count, dim = points.agg(F.count("*"), F.max(F.size("point"))).first()
        if not dim:
            return cls(
                scale, count, [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0))
            )
        sums = _compute_exact_sums(
            points, np.zeros(dim, object), lambda block: block.sum(axis=0)
        )
        covariance = _polarised_covariance(points, count, sums)

        variances, axes = (
            np.flip(values, axis=-1) for values in np.linalg.eigh(covariance)
        )
        top_idx = np.flatnonzero(variances > _NOISE_FLOOR * variances[0])[:components]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dim)])
        return cls(
            scale,
            count,
            list(sums),
            covariance,
            variances[top_idx],
            (axes * signs)[:, top_idx],
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the last saved model, so that new vectors are projected into the same space."""
        rows = sorted(store.read("whitening").collect())
        metadata = store.note("whitening")
        sums = [int(row.sum) for row in rows]
        variances = np.array(metadata["variances"])
        covariance = np.reshape(
            [row.covariance for row in rows], (len(sums), len(sums))
        )
        axes = np.reshape([row.axes for row in rows], (len(sums), len(variances)))
        return cls(
            metadata["scale"], metadata["count"], sums, covariance, variances, axes
        )

    def save(self, transaction: Transaction) -> None:
        """Save the model losslessly as a table with one row per dimension."""
        dimension_stats = zip(
            map(str, self.sums), self.covariance, self.axes, strict=True
        )
        rows = [(dimension, *stats) for dimension, stats in enumerate(dimension_stats)]
        table = create_small_table(transaction.store.spark, rows, _DIMENSION_SCHEMA)
        transaction.replace("whitening", table)
        metadata = {
            "scale": self.scale,
            "count": self.count,
            "variances": self.variances.tolist(),
        }
        transaction.set_note("whitening", metadata)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / np.trace(self.covariance)).tolist()

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Compute ``deviation`` and the ``whitened`` vector for each ``vec_id`` without a shuffle.

        The deviation is the quantized vector's squared distance from the mean, multiplied by
        ``count`` squared to make it an integer; it is null if it exceeds 38 digits. Vectors longer
        than the fitted dimension are truncated.
        """
        count = max(self.count, 1)
        sums = np.array(self.sums, object)
        centre, remainders = sums // count, sums % count
        projection = self.axes / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, block in _iter_centred_blocks(batches, centre):
                whitened = (
                    block.astype(float) - (remainders / count).astype(float)
                ) @ projection
                deviations = _sum_squared_deviations(block, count, remainders)
                columns = [ids, deviations, matrix_to_ragged(whitened).to_lists()]
                yield pa.record_batch(
                    columns, names=["vec_id", "deviation", "whitened"]
                )

        return _quantize_vectors(embeddings, self.scale).mapInArrow(
            whiten, WHITENED_SCHEMA
        )

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        errors = [
            F.expr(f"abs(covar_pop(value, whitened[{i}]) - int(component = {i}))")
            for i in range(len(self.variances))
        ]
        exploded = whitened.select(
            "whitened", F.posexplode("whitened").alias("component", "value")
        )
        max_errors = exploded.groupBy("component").agg(
            F.array_max(F.array(*errors)).alias("error")
        )
        return max_errors.agg(F.max("error")).first()[0] or 0.0


def _quantize_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and the integer-quantized ``point`` for each valid vector."""
    is_valid = f"c IS NOT NULL AND abs({scale} * double(c)) < {2**63}D"
    return embeddings.filter(f"forall(embedding, c -> {is_valid})").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, c -> floor({scale} * double(c))) AS point",
    )


def _polarised_covariance(
    points: DataFrame, count: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the covariance by centring on the floored mean, then correcting for the remainder."""
    row_idx, col_idx = np.triu_indices(len(sums))

    def sum_pair_squares(block: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(block.T)
        pair_sums = (columns[start:] + column for start, column in enumerate(columns))
        return np.concatenate(
            [(pair_sum * pair_sum).sum(axis=1) for pair_sum in pair_sums]
        )

    squares = _compute_exact_sums(points, sums // count, sum_pair_squares)
    remainders = sums % count
    # These variances are scaled by count squared. On the diagonal, Var(a + a) = 4 Var(a).
    pair_variances = count * squares - (remainders[row_idx] + remainders[col_idx]) ** 2
    variances = pair_variances[row_idx == col_idx] // 4
    covariance = np.zeros((len(sums), len(sums)))
    upper_triangle = (pair_variances - variances[row_idx] - variances[col_idx]) / (
        2 * count**2
    )
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
    return covariance


def _compute_exact_sums(
    points: DataFrame, centre: np.ndarray, agg_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``agg_fn`` to each centred block and sum the integer results without overflow."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            agg_fn(block).astype(object)
            for _, block in _iter_centred_blocks(batches, centre)
        )
        signs = np.where(totals < 0, -1, 1)
        magnitudes = np.abs(totals)
        for shift in range(0, int(np.max(magnitudes)).bit_length(), _DIGIT_BITS):
            digits = signs * ((magnitudes >> shift) % 2**_DIGIT_BITS).astype(np.int64)
            columns = [np.arange(len(digits)), np.full(len(digits), shift), digits]
            yield pa.record_batch(columns, names=["place", "shift", "digit"])

    partials = points.mapInArrow(sum_partition, "place long, shift long, digit long")
    summed = partials.groupBy("place", "shift").agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    )
    totals = agg_fn(np.zeros((1, len(centre)), object))
    for batch in summed.toArrow().to_batches():
        for index, shift, digit in zip(*batch.to_pydict().values(), strict=True):
            totals[index] += int(digit) << shift
    return totals


def _iter_centred_blocks(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ids and centred points, using Python integers if sums of squares could overflow."""
    dim, centre = len(centre), centre.astype(np.int64)
    block_size = _VALUES_PER_BLOCK // max(dim, 1) + 1
    for batch in batches:
        for rows in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            lengths = pc.list_value_length(rows["point"]).to_numpy()
            block = np.zeros((len(rows), max(dim, lengths.max())), np.int64)
            block[np.arange(block.shape[1]) < lengths[:, None]] = rows[
                "point"
            ].flatten()
            block = block[:, :dim]
            if np.abs(block - centre.astype(float)).max(initial=0) >= 2**21:
                block = block.astype(object)
            yield rows["vec_id"], block - centre


def _sum_squared_deviations(
    block: np.ndarray, count: int, remainders: np.ndarray
) -> pa.Array:
    """Sum ``(count * y - r) ** 2`` per row, expanding the square so only row totals grow large."""
    squares = (block * block).sum(axis=1).astype(object)
    fits_int64 = count * block.shape[1] < 2**40
    cross_terms = (
        block @ remainders.astype(np.int64 if fits_int64 else object)
    ).astype(object)
    totals = count**2 * squares - 2 * count * cross_terms + (remainders**2).sum()
    return pa.array(
        [Decimal(t) if t < 10**38 else None for t in totals], pa.decimal128(38, 0)
    )
