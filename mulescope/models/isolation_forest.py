"""Isolation forest anomaly detection: accounts isolated by few random splits are outliers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulescope.errors import NotEnoughData
from mulescope.functions.numbers import formulas_to_columns, zero_fill_sql
from mulescope.models import isolation_trees
from mulescope.models.scaling import FeatureScaler
from mulescope.sources.store import Store, Transaction

# Serialize the module with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

NODE_SCHEMA = "tree_id int, node_id int, depth int, n_rows int, feature string, split_value double"


@dataclass(frozen=True)
class ForestSettings:
    """The number of trees, the maximum sample size per tree and the random seed."""

    trees: int = 42
    sample_size: int = 256
    seed: int = 100

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2 or self.seed < 0:
            raise ValueError(
                "a forest needs a tree, two accounts per tree and a seed of 0 or more"
            )


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class IsolationForest:
    """A scaler and the trees fitted on its output, each with under four nodes per sampled row."""

    scaling: FeatureScaler
    nodes: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str = "acct",
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> Self:
        """Fit on unscaled features. The input is scanned twice and needs at least two rows."""
        scaler = FeatureScaler.fit(df, features)
        if scaler.rows < 2:
            raise NotEnoughData("an isolation forest needs at least two accounts")
        feature_names = scaler.features
        seed = settings.seed
        means = list(scaler.means.values())
        stddevs = list(scaler.deviations.values())

        def grow_tree(group_key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
            rng = np.random.default_rng([seed, *group_key])
            unscaled = sample_pdf[feature_names].to_numpy()
            nodes = isolation_trees.grow((unscaled - means) / stddevs, unscaled, rng)
            return pd.DataFrame(
                (
                    *group_key,
                    *node,
                    None if feature is None else feature_names[feature],
                    threshold,
                )
                for *node, feature, threshold in nodes
            )

        filled_df = df.select(
            key,
            *formulas_to_columns({name: zero_fill_sql(name) for name in feature_names}),
        )
        samples_by_tree = _draw_samples(filled_df, key, scaler.rows, settings).groupBy(
            "tree_id"
        )
        return cls(
            scaler,
            _collect_nodes(samples_by_tree.applyInPandas(grow_tree, NODE_SCHEMA)),
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved forest from a store."""
        return cls(
            FeatureScaler(**store.note("scaling")), _collect_nodes(store.read("forest"))
        )

    def save(self, transaction: Transaction) -> None:
        """Write the node table and the scaler parameters."""
        transaction.replace("forest", self.node_table(transaction.store.spark))
        transaction.set_note("scaling", asdict(self.scaling))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Scaled values <= ``split_value`` go to node ``2 * node_id``."""
        return spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1)

    def first_trees(self, num_trees: int) -> Self:
        """Return a forest of the first ``num_trees`` trees, as if refitted with the same seed."""
        return replace(self, nodes=self.nodes.filter(pc.field("tree_id") < num_trees))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the mean ``path_length`` and a ``score`` in (0, 1]; higher is more anomalous."""
        path_lengths_df = df.withColumn("path_length", self._path_length())
        return path_lengths_df.withColumn("score", self._score_of(F.col("path_length")))

    def score_column(self) -> Column:
        """Return the anomaly score as a column expression over the unscaled features."""
        return self._score_of(self._path_length())

    def _score_of(self, path_length: Column) -> Column:
        expected_length = float(
            isolation_trees.expected_path_length(pc.max(self.nodes["n_rows"]).as_py())
        )
        return F.pow(2.0, -path_length / expected_length)

    def _path_length(self) -> Column:
        feature_names = self.scaling.features
        nodes = self.nodes.to_pandas()
        sample_size = int(nodes.n_rows.max())
        shape = (
            nodes.tree_id.max() + 1,
            2 ** (isolation_trees.get_depth_limit(sample_size) + 1),
        )
        features = np.zeros(shape, np.intp)
        thresholds = np.zeros(shape)
        leaf_path_lengths = np.zeros(shape)
        internal_nodes = nodes[nodes.feature.notna()]
        leaves = nodes[nodes.feature.isna()]
        features[internal_nodes.tree_id, internal_nodes.node_id] = (
            internal_nodes.feature.map(feature_names.index)
        )
        thresholds[internal_nodes.tree_id, internal_nodes.node_id] = (
            internal_nodes.split_value
        )
        remaining_lengths = isolation_trees.expected_path_length(
            leaves.n_rows.to_numpy()
        )
        leaf_path_lengths[leaves.tree_id, leaves.node_id] = (
            leaves.depth + remaining_lengths
        )

        @F.pandas_udf("double")
        def path_length(features_pdf: pd.DataFrame) -> pd.Series:
            values = features_pdf.to_numpy()
            return pd.Series(
                isolation_trees.mean_path_length(
                    values, features, thresholds, leaf_path_lengths
                )
            )

        return path_length(F.struct(*self.scaling.columns()))


def _draw_samples(
    df: DataFrame, key: str, num_rows: int, settings: ForestSettings
) -> DataFrame:
    """Sample accounts for each tree by taking the smallest hashes of seed, tree ID and key."""
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(0, {settings.trees - 1})) AS tree_id"
    )
    hashed_df = exploded_df.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64({settings.seed}, tree_id, `{key}`), 1) AS draw",
    )
    # Rank only this fraction of the hashes. The probability of keeping too few is below 1e-40.
    fraction = (4 * settings.sample_size + 100) / num_rows
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy("draw", key))
    ranked_df = hashed_df.where(F.col("draw") < fraction * 2.0**63).withColumn(
        "place", rank
    )
    return ranked_df.where(F.col("place") <= settings.sample_size)


def _collect_nodes(nodes_df: DataFrame) -> pa.Table:
    return nodes_df.toArrow().sort_by(
        [("tree_id", "ascending"), ("node_id", "ascending")]
    )
