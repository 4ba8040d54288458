"""Job input tables, each stored as a file or directory named ``NAME.csv`` or ``NAME.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope import files, schemas
from mulescope.plans.scratch import materialize_unless_small
from mulescope.sources.csv_tables import apply_schema, read_csv_text
from mulescope.sources.deliveries import read_lines

# "" is distinct from null in the library's own labelled table and in raw lines, which may be empty.
_TABLES_WITH_EMPTY_STRINGS = (schemas.LABELLED_TABLE, schemas.DELIVERY_TABLE)


def ranking_path(folder: str, model: str) -> str:
    """Return the path of a model's feature ranking CSV under ``folder``."""
    return f"{folder}/{schemas.RANKING_TABLE}_{model}.csv"


@dataclass(frozen=True)
class InputTables:
    """The tables in an input directory. Accessing a missing table raises ``FileNotFoundError``."""

    spark: SparkSession
    folder: str

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger, with one row per transfer."""
        return self._table(schemas.LEDGER_TABLE, schemas.LEDGER)

    @cached_property
    def alerts(self) -> DataFrame:
        """Reported accounts with their alert day; a higher ``row_no`` means a later alert."""
        return self._table(schemas.ALERT_TABLE, schemas.ALERTS)

    @cached_property
    def predict(self) -> DataFrame:
        """The accounts to score."""
        return self._table(schemas.PREDICT_TABLE, schemas.PREDICT)

    @cached_property
    def labelled(self) -> DataFrame:
        """Accounts with a label and the 31 directional features."""
        return self._table(schemas.LABELLED_TABLE, schemas.LABELLED)

    @cached_property
    def rankings(self) -> DataFrame:
        """Each model's feature importances, read from a single table or one CSV per model.

        ``row_no`` holds the row order, which is also the rank.
        """
        if not any(
            files.exists(self.spark, ranking_path(self.folder, m))
            for m in schemas.MODELS
        ):
            return self._table(schemas.RANKING_TABLE, schemas.RANKING)
        return reduce(DataFrame.union, map(self._ranking_file, schemas.MODELS))

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """Raw lines of newly delivered ledger files, read from a directory or a table of lines."""
        delivery_folder = f"{self.folder}/{schemas.DELIVERY_TABLE}"
        if files.exists(self.spark, delivery_folder):
            return read_lines(self.spark, delivery_folder)
        return self._table(schemas.DELIVERY_TABLE, schemas.DELIVERED_LINES)

    def _table(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a Parquet or CSV table. Large CSVs are materialized so they are parsed only once."""
        parquet_path = f"{self.folder}/{name}.parquet"
        if files.exists(self.spark, parquet_path):
            return apply_schema(self.spark.read.parquet(parquet_path), columns)
        numbered = "row_no" in columns
        keep_empty = name in _TABLES_WITH_EMPTY_STRINGS
        raw_df = read_csv_text(
            self.spark, f"{self.folder}/{name}.csv", numbered, keep_empty
        )
        return materialize_unless_small(apply_schema(raw_df, columns))

    def _ranking_file(self, model: str) -> DataFrame:
        """Read a ranking CSV, accepting any ``importance*`` column since names vary by tool."""
        raw_df = read_csv_text(
            self.spark, ranking_path(self.folder, model), numbered=True
        )
        renames = {
            name: "importance"
            for name in raw_df.columns
            if name.startswith("importance")
        }
        ranking = raw_df.withColumnsRenamed(renames).withColumn("model", F.lit(model))
        return apply_schema(ranking, schemas.RANKING)
