"""Joins and aggregations on skewed keys, where one value may account for a third of all rows.

Hot keys are detected by sampling. Which keys are classified as hot affects performance but never
the result. Two strategies keep them from overloading a task:

* ``SaltedRows`` splits each hot key into salt buckets that are shuffled like ordinary keys. The
  input is scanned once, but aggregates have to be merged across buckets.
* ``KeyedRows`` leaves hot-key rows in their input partitions: lookups are broadcast to them, and
  only their partial aggregates are shuffled. It supports any aggregation and never shuffles the hot
  rows, but scans the input twice, once for hot keys and once for the rest.

The sample also provides ``size``, the estimated row count used to choose shuffle partition counts.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.plans.sizes import is_broadcastable, needs_more_partitions, spread

_log = logging.getLogger(__name__)

HOT_KEY_ROWS_SETTING = "spark.mulescope.hotKeyRows"
FILTER_WORDS_SETTING = "spark.mulescope.maxFilterWords"

SALT = "_salt"

_DEFAULT_HOT_KEY_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000

# Bloom filter size limits in 64-bit words. The maximum produces a broadcast of about 50 MB.
_LEAST_FILTER_WORDS = 2**12
_DEFAULT_MOST_FILTER_WORDS = 2**20
# These load factors give false positive rates of 1 in 200 and 1 in 7, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16
_BITS_PER_KEY = 4

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str, lookup: DataFrame | None = None) -> dict:
    """Map each ``key`` value with too many rows for one task to the number of tasks it needs.

    Counts are estimated from a sample. At most 10,000 keys are returned, largest first, so any key
    beyond that limit has under 0.01% of the rows. If ``lookup`` is given, only its keys count.
    """
    return _sample_key_stats(df, key, lookup)[0]


def _sample_key_stats(
    df: DataFrame, key: str, lookup: DataFrame | None = None
) -> tuple[dict, int]:
    """Return the hot keys and the estimated row count after joining ``lookup`` (0 if small)."""
    if is_broadcastable(df):
        return {}, 0
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    size = F.col("count")
    if lookup is not None:
        counts = counts.join(
            lookup.groupBy(key).agg(F.count("*").alias("matches")), key
        )
        size *= F.col("matches")
    with_total = counts.rollup(key).agg(
        F.sum("count").alias("count"),
        F.sum(size).alias("size"),
        F.grouping(key).alias("is_total"),
    )
    stats_df = with_total.filter(
        (F.col("is_total") == 1) | (F.col("count") >= threshold * fraction)
    )
    top_rows = stats_df.orderBy(F.desc("is_total"), F.desc("count")).take(
        _MAX_HOT_KEYS + 1
    )
    tasks_per_key = {
        value: math.ceil(count / (threshold * fraction))
        for value, count, *_ in top_rows[1:]
    }
    return tasks_per_key, round(top_rows[0]["size"] / fraction) if top_rows else 0


@dataclass(frozen=True, eq=False)
class SaltedRows:
    """A DataFrame with salted hot keys. ``parts`` maps each hot key to its salt bucket count.

    The ``SALT`` column exists only if there are hot keys: 0 for ordinary keys, else the bucket.
    """

    key: str
    rows: DataFrame
    parts: Mapping[object, int]
    size: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, lookup: DataFrame | None = None) -> Self:
        """Salt the hot keys. Keys missing from ``lookup``, if given, are ignored and prefiltered.

        The salt is derived from the input partition ID, so even duplicate rows are distributed.
        """
        salted = cls(key, df, *_sample_key_stats(df, key, lookup))
        if lookup is not None:
            df = prefilter_by_lookup(df, lookup, key)
        if salted.parts:
            salt = F.spark_partition_id() % salted._part_count() + 1
            df = df.withColumn(SALT, F.coalesce(salt, F.lit(0)))
        return replace(salted, rows=df)

    def transform(self, func: Transform) -> Self:
        """Apply a row-wise transformation, which must preserve the key and salt columns."""
        return replace(self, rows=func(self.rows))

    def join(self, lookup: DataFrame, how: str = "inner") -> Self:
        """Join a lookup with at most a few rows per key; ``how`` must be inner or a left variant.

        A small lookup is broadcast. Otherwise its hot-key rows are replicated for each salt bucket.
        """
        df, join_keys = self.rows, [self.key]
        if is_broadcastable(lookup):
            return replace(self, rows=df.join(F.broadcast(lookup), join_keys, how))
        if self.parts:
            salts = F.coalesce(F.sequence(F.lit(1), self._part_count()), F.lit([0]))
            lookup = lookup.withColumn(SALT, F.explode(salts))
            join_keys = [self.key, SALT]
        if needs_more_partitions(df.sparkSession, self.size):
            df = self.shuffled()
            lookup = spread(lookup, self.size, *join_keys)
        return replace(self, rows=df.join(lookup, join_keys, how))

    def shuffled(self) -> DataFrame:
        """Repartition by key, and also by salt if there are hot keys."""
        return spread(
            self.rows, self.size, *[self.key, SALT] if self.parts else [self.key]
        )

    def divided(self) -> "KeyedRows":
        """Convert to unsalted ``KeyedRows``, for results that cannot be merged across buckets."""
        return KeyedRows.by_values(
            self.rows.drop(SALT), self.key, self.parts, self.size
        )

    def _part_count(self) -> Column:
        """Return the salt bucket count for the row's key, or null for an ordinary key.

        Map lookups are linear scans, so they are evaluated only for hot keys.
        """
        key = F.col(self.key)
        non_null = {v: count for v, count in self.parts.items() if v is not None}
        counts = F.map_from_arrays(F.lit([*non_null]), F.lit([*non_null.values()]))
        null_case = F.when(key.isNull(), F.lit(self.parts.get(None)).cast("int"))
        return (
            null_case.when(key.isin([*non_null]), counts[key])
            if non_null
            else null_case
        )


@dataclass(frozen=True, eq=False)
class KeyedRows:
    """A DataFrame split into ordinary-key and hot-key rows on one key column."""

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None
    size: int = 0

    @classmethod
    def split(cls, df: DataFrame, key: str) -> Self:
        """Detect the hot values of ``key`` and split the DataFrame on them."""
        return cls.by_values(df, key, *_sample_key_stats(df, key))

    @classmethod
    def by_values(
        cls, df: DataFrame, key: str, hot_values: Iterable, size: int = 0
    ) -> Self:
        """Split the DataFrame on the given hot values. Null is never treated as hot."""
        values = [value for value in hot_values if value is not None]
        if not values:
            return cls(key, df, size=size)
        _log.info("%d hot values of %s", len(values), key)
        is_hot = F.col(key).isNotNull() & F.col(key).isin(values)
        return cls(key, df.filter(~is_hot), df.filter(is_hot), is_hot, size)

    def narrow(self, lookup: DataFrame) -> Self:
        """Drop most ordinary rows with no match in ``lookup`` before a join shuffles them."""
        return replace(
            self, ordinary=prefilter_by_lookup(self.ordinary, lookup, self.key)
        )

    def join(
        self, lookup: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
    ) -> Self:
        """Join a lookup with at most a few rows per key; ``how`` must be inner or a left variant.

        The full lookup is broadcast only if it is small. Its hot-key rows are always broadcast,
        since their count is bounded by the number of hot keys.
        """
        join_keys = [self.key, *also_on]
        full_lookup = F.broadcast(lookup) if is_broadcastable(lookup) else lookup
        joined = replace(self, ordinary=self.ordinary.join(full_lookup, join_keys, how))
        if self.hot is None:
            return joined
        hot_lookup = F.broadcast(lookup.filter(self.is_hot))
        return replace(joined, hot=self.hot.join(hot_lookup, join_keys, how))

    @contextmanager
    def kept_by_key(self) -> Iterator[Self]:
        """Cache ordinary rows partitioned and sorted, so repeated joins shuffle only lookups."""
        if is_broadcastable(self.ordinary):
            yield self
            return
        cached_df = (
            self.ordinary.repartition(self.key).sortWithinPartitions(self.key).persist()
        )
        try:
            yield replace(self, ordinary=cached_df)
        finally:
            cached_df.unpersist()

    def aggregate(self, func: Transform) -> DataFrame:
        """Apply a chain of ``groupBy`` aggregations, each of which must group by the key."""
        result = func(spread(self.ordinary, self.size, self.key))
        return result if self.hot is None else result.unionByName(func(self.hot))

    def with_totals(
        self, aggs: Mapping[str, Column], extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Add per-key aggregates to every row. Grouping columns must not contain nulls.

        Ordinary keys use a window. That would send each hot key to a single task, so hot keys are
        aggregated separately and broadcast-joined back. Small tables also use the broadcast join.
        """
        group_cols = [self.key, *extra_keys]

        def add_via_join(df: DataFrame) -> DataFrame:
            agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
            return df.join(
                F.broadcast(df.groupBy(*group_cols).agg(*agg_exprs)), group_cols
            )

        def add_via_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*group_cols)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggs.items()}
            )

        result = (
            add_via_join(self.ordinary)
            if is_broadcastable(self.ordinary)
            else add_via_window(self.ordinary)
        )
        return (
            result if self.hot is None else result.unionByName(add_via_join(self.hot))
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    selective: bool = False,
) -> DataFrame:
    """Join to a lookup with few rows per key, without shuffling a hot key to a single task.

    Set ``selective`` if the join drops unmatched rows and most rows are unmatched.
    """
    keyed = KeyedRows(key, df) if is_broadcastable(lookup) else KeyedRows.split(df, key)
    return (keyed.narrow(lookup) if selective else keyed).join(lookup, how).rows()


def sparse_match_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Left join or left anti join wide rows without shuffling the unmatched majority.

    Unless the lookup is small, ``df`` is scanned twice: once for rows that pass the lookup's Bloom
    filter and once for the rest.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if not (bloom_filter := _build_bloom_filter(lookup, key)):
        return df.join(lookup, key, how)
    joined = df.join(*bloom_filter, "left_semi").join(lookup, key, how)
    return joined.unionByName(
        df.join(*bloom_filter, "left_anti"), allowMissingColumns=True
    )


def prefilter_by_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows with no match in a large lookup, using a Bloom filter if one can be built."""
    bloom_filter = (
        None if is_broadcastable(lookup) else _build_bloom_filter(lookup, key)
    )
    return df.join(*bloom_filter, "left_semi") if bloom_filter else df


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column] | None:
    """Return a Bloom filter as a broadcast DataFrame of non-zero words and its join condition.

    The filter is sized to the lookup. Returns None if it would be saturated at the maximum size.
    """
    max_words = int(
        lookup.sparkSession.conf.get(
            FILTER_WORDS_SETTING, str(_DEFAULT_MOST_FILTER_WORDS)
        )
    )
    key_count = lookup.count()
    if key_count > max_words * _MOST_KEYS_PER_WORD:
        _log.info(
            "%d keys are too many for a filter; raise %s",
            key_count,
            FILTER_WORDS_SETTING,
        )
        return None
    word_count = min(max(key_count // _KEYS_PER_WORD, _LEAST_FILTER_WORDS), max_words)
    word_index = F.expr(f"pmod(xxhash64(`{key}`), {word_count})")
    mask = F.expr(
        " | ".join(f"(1L << (hash(`{key}`) >> {6 * n}))" for n in range(_BITS_PER_KEY))
    )
    words = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return F.broadcast(words), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
