"""A directory of Parquet tables with atomic multi-table commits.

Each write goes to a new *segment* directory and becomes visible only when a numbered commit file
references it. A failed run therefore leaves the last commit intact, and nothing is overwritten.
A store supports one writer at a time and any number of readers.

The segments of a keyed table are clustered by key hash, so lookups can use Parquet statistics to
skip files and pages that hold other keys.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mulescope import files
from mulescope.plans.sizes import (
    is_broadcastable,
    needs_more_partitions,
    get_shuffle_partitions,
    spread,
    estimate_task_count,
)
from mulescope.plans.skew import prefilter_by_lookup

_log = logging.getLogger(__name__)

# Number of similarly sized segments in a keyed table that triggers their compaction into one.
SEGMENTS_PER_MERGE = 4

_KEY_HASH = "key_hash"
_PAGE_ROWS = 4096
# Lower bound on a segment's recorded size, since smaller segments cost just as much to open.
_MIN_BYTES = 2**15
_MAX_PUSHED_KEYS = 512
_MERGED_FILE_BYTES = 2**24
# IDs make up most of a store's size, and Snappy compresses them poorly.
_COMPRESSION = "zstd"


def hash_bucket_expr(hash_expr: str, count: int) -> str:
    """Return SQL that maps a 64-bit hash to one of ``count`` equal-width, ascending buckets."""
    return f"int(((({hash_expr}) >> 32) + {2**31}) * {count} >> 32)"


def estimate_file_count(spark: SparkSession, expected_rows: int = 0) -> int:
    """Return the number of files to write for a large segment."""
    return max(get_shuffle_partitions(spark), estimate_task_count(spark, expected_rows))


class Store:
    """A snapshot of a directory's tables and metadata, loaded on open and updated on each commit.

    If ``keep_versions`` is set, ``expire`` runs with that retention after every commit.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._keep_versions = keep_versions
        # Maps each segment written by this instance to the last version that referenced it.
        self._own_segments: dict[str, int] = {}
        commit_path = files.find_last_glob_match(spark, f"{root}/commits/[0-9]*.json")
        empty_commit = {"version": 0, "tables": {}, "notes": {}}
        self._commit = (
            files.read_json(spark, commit_path) if commit_path else empty_commit
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit["version"]

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._commit["tables"]

    def segments(self, table: str) -> list[str]:
        """Return the table's active segment paths. Its other directories may be deleted."""
        names = self._entry(table)["segments"] if self.has(table) else []
        return [f"{self.root}/{table}/{name}" for name in names]

    def folder(self, name: str) -> str:
        """Return the latest committed path created by ``Transaction.new_folder`` for ``name``."""
        return f"{self.root}/{name}/{self._entry(name)['segments'][-1]}"

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON value from the commit metadata."""
        return self._commit["notes"].get(name, default)

    def read(self, table: str) -> DataFrame:
        """Read the table's committed rows. Later commits do not change the returned DataFrame."""
        return _read_table(self, table, self._entry(table))

    def lookup(
        self,
        table: str,
        keys_df: DataFrame,
        where: Column | str = "true",
        expected_rows: int = 0,
    ) -> DataFrame:
        """Return the rows of a keyed table that match ``keys_df``, possibly with false positives.

        Small key sets are pushed down to Parquet; larger ones filter the scan. Either way, almost
        no unmatched rows are shuffled or sorted. ``keys_df`` is evaluated more than once. ``where``
        is also pushed down, and must match either all versions of a row or none. A higher
        ``expected_rows`` uses more tasks to select the latest version of each row.
        """
        entry = self._entry(table)
        rows = _scan_segments(self, table, entry).filter(where)
        hashes = _with_key_hash(keys_df, entry).select(_KEY_HASH)
        collected_hashes = [row[_KEY_HASH] for row in hashes.take(_MAX_PUSHED_KEYS + 1)]
        if len(collected_hashes) <= _MAX_PUSHED_KEYS:
            rows = rows.filter(_build_hash_predicate(sorted(set(collected_hashes))))
        elif is_broadcastable(hashes):
            rows = rows.join(F.broadcast(hashes), _KEY_HASH, "left_semi")
        else:
            unfiltered_df = rows
            rows = prefilter_by_lookup(rows, hashes, _KEY_HASH)
            if len(entry["segments"]) > 1 and needs_more_partitions(
                self.spark, expected_rows
            ):
                unfiltered_count = rows.count() if rows is unfiltered_df else 0
                rows = spread(
                    rows, max(expected_rows, unfiltered_count), *entry["keys"]
                )
        return _get_latest_records(rows, entry).select(*_get_column_names(entry))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        commit = deepcopy(self._commit) | {"version": self.version + 1}
        with ThreadPoolExecutor() as thread_pool:
            transaction = Transaction(self, commit, thread_pool)
            yield transaction
        for future in transaction.side_writes:
            future.result()
        files.publish_json(
            self.spark, f"{self.root}/commits/{commit['version']:010d}.json", commit
        )
        self._commit = commit
        _log.info("committed version %d of %s", self.version, self.root)

        active_paths = {
            path for table in commit["tables"] for path in self.segments(table)
        }
        owned_paths = [
            *transaction.written,
            *active_paths.intersection(self._own_segments),
        ]
        self._own_segments |= dict.fromkeys(owned_paths, self.version)
        if self._keep_versions is not None:
            self.expire(self._keep_versions)

    def expire(self, keep_versions: int = 1) -> None:
        """Delete this instance's segments not referenced by the last ``keep_versions`` versions.

        Readers of older versions must have finished. Segments from other runs are never deleted.
        """
        for path, last_version in list(self._own_segments.items()):
            if last_version <= self.version - max(keep_versions, 1):
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
                del self._own_segments[path]

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table} has been committed in {self.root}"
            )
        return self._commit["tables"][table]


class Transaction:
    """The writes staged for a single commit."""

    def __init__(self, store: Store, commit: dict, thread_pool: Executor) -> None:
        self.store = store
        self.written: list[str] = []
        self.side_writes: list[Future] = []
        self._commit = commit
        self._threads = thread_pool

    @property
    def version(self) -> int:
        """The store's version once this transaction is committed."""
        return self._commit["version"]

    def set_note(self, name: str, value: Any) -> None:
        """Store a small JSON value in the commit metadata."""
        self._commit["notes"][name] = value

    def meanwhile(self, write_fn: Callable[[], None]) -> None:
        """Run a write in the background. The rest of the transaction must not access its table.

        The commit waits for the write and is aborted if it fails.
        """
        write_in_job_group = inheritable_thread_target(self.store.spark)(write_fn)
        self.side_writes.append(self._threads.submit(write_in_job_group))

    def new_folder(self, name: str) -> str:
        """Return a new path for files of any format, replacing those stored under ``name``."""
        self._commit["tables"][name] = {"segments": []}
        return self._new_segment(name)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit["tables"].pop(table, None)
        self.append(table, rows, partition_by)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._declare(table, rows, [])
        writer = rows.write.partitionBy(*partition_by)
        writer.parquet(self._new_segment(table), compression=_COMPRESSION)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Insert or replace rows by key. Keys in ``rows`` must be unique and non-null.

        Readers take each key from the latest segment containing it. Recent segments are compacted
        together, and a large segment is rewritten only once later ones total half its size.
        Rows within a file are sorted on ``sort_by``, which should list columns lookups filter on.
        """
        self._declare(table, rows, keys)
        self._merge_recent(table, sort_by)
        hashed_df = _with_key_hash(rows, self._commit["tables"][table])
        if not is_broadcastable(rows):
            # Hashes are uniform, so equal-width ranges give evenly sized files without sampling.
            count = estimate_file_count(rows.sparkSession)
            hashed_df = hashed_df.repartitionById(
                count, F.expr(hash_bucket_expr(_KEY_HASH, count))
            )
        self._write_sorted(table, hashed_df, sort_by)

    def upsert_clustered(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        key_hash: str | None = None,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert rows that are already range-partitioned by key hash, avoiding a shuffle.

        A new table may define a custom ``key_hash`` as a SQL expression over the keys. Returns the
        rows read back from disk, including ``passthrough_cols``, which the table schema omits.
        """
        entry = self._declare(table, rows.drop(*passthrough_cols), keys, key_hash)
        self._merge_recent(table, sort_by)
        path = self._write_sorted(table, _with_key_hash(rows, entry), sort_by)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def take_back(self, table: str, keep: int) -> DataFrame:
        """Unregister all but the first ``keep`` segments and return their rows for rewriting."""
        entry = self._commit["tables"][table]
        removed_df = _read_table(
            self.store, table, _slice_segments(entry, slice(keep, None))
        )
        del entry["segments"][keep:], entry["bytes"][keep:]
        return removed_df

    def last_written(self, table: str) -> DataFrame:
        """Read back the table's most recently written segment."""
        return _read_table(
            self.store,
            table,
            _slice_segments(self._commit["tables"][table], slice(-1, None)),
        )

    def _declare(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        key_hash: str | None = None,
    ) -> dict:
        entry = {
            "schema": rows.schema.jsonValue(),
            "keys": list(keys),
            "segments": [],
            "bytes": [],
        }
        return self._commit["tables"].setdefault(table, entry | {_KEY_HASH: key_hash})

    def _new_segment(self, table: str) -> str:
        segments = self._commit["tables"][table]["segments"]
        segments.append(
            f"segment={self.version:010d}-{len(self.written):06d}-{uuid4().hex}"
        )
        path = f"{self.store.root}/{table}/{segments[-1]}"
        self.written.append(path)
        return path

    def _merge_recent(self, table: str, sort_by: Sequence[str]) -> None:
        """Compact recent segments. Range bounds are sampled because a custom hash may be skewed."""
        entry = self._commit["tables"][table]
        sizes = entry["bytes"]
        keep = len(entry["bytes"]) - 1
        while keep > 0 and sizes[keep - 1] <= 2 * sum(sizes[keep:]):
            keep -= 1
        if len(sizes) - keep < SEGMENTS_PER_MERGE:
            return
        count = max(
            estimate_file_count(self.store.spark),
            sum(sizes[keep:]) // _MERGED_FILE_BYTES,
        )
        merged_df = _with_key_hash(self.take_back(table, keep), entry)
        if not is_broadcastable(merged_df):
            merged_df = merged_df.repartitionByRange(count, _KEY_HASH)
        self._write_sorted(table, merged_df, sort_by)

    def _write_sorted(
        self, table: str, hashed_df: DataFrame, sort_by: Sequence[str]
    ) -> str:
        spark = self.store.spark
        path = self._new_segment(table)
        writer = hashed_df.sortWithinPartitions(*sort_by, _KEY_HASH).write
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(path, compression=_COMPRESSION)
        self._commit["tables"][table]["bytes"].append(
            max(files.size(spark, path), _MIN_BYTES)
        )
        return path


def _read_table(store: Store, table: str, entry: dict) -> DataFrame:
    """Read a table. Its oldest segment, usually the largest, is anti-joined to avoid a sort."""
    if not entry["keys"] or len(entry["segments"]) == 1:
        return _scan_segments(store, table, entry).select(*_get_column_names(entry))
    base = _slice_segments(entry, slice(1))
    deltas = _slice_segments(entry, slice(1, None))
    updates = _scan_segments(store, table, deltas)
    unchanged_df = _scan_segments(store, table, base).join(
        updates, entry["keys"], "left_anti"
    )
    return unchanged_df.unionByName(_get_latest_records(updates, deltas)).select(
        *_get_column_names(entry)
    )


def _scan_segments(store: Store, table: str, entry: dict) -> DataFrame:
    schema = StructType.fromJson(entry["schema"])
    folder = f"{store.root}/{table}"
    if entry["keys"]:
        schema.add(_KEY_HASH, "long")
    reader = store.spark.read.schema(schema.add("segment", "string")).option(
        "basePath", folder
    )
    return reader.parquet(*[f"{folder}/{segment}" for segment in entry["segments"]])


def _get_latest_records(rows: DataFrame, entry: dict) -> DataFrame:
    if len(entry["segments"]) == 1:
        return rows
    newest_first = Window.partitionBy(*entry["keys"]).orderBy(F.desc("segment"))
    ranked_df = rows.withColumn("_age", F.row_number().over(newest_first))
    return ranked_df.filter("_age = 1").drop("_age")


def _slice_segments(entry: dict, segments: slice) -> dict:
    return entry | {"segments": entry["segments"][segments]}


def _get_column_names(entry: dict) -> list[str]:
    return StructType.fromJson(entry["schema"]).names


def _with_key_hash(rows: DataFrame, entry: dict) -> DataFrame:
    hash_sql = entry.get(_KEY_HASH)
    return rows.withColumn(
        _KEY_HASH, F.expr(hash_sql) if hash_sql else F.xxhash64(*entry["keys"])
    )


def _build_hash_predicate(hashes: list[int]) -> str:
    """Build a balanced OR tree of equalities; Parquet prunes a long IN list only by min/max."""
    if len(hashes) <= 1:
        return f"{_KEY_HASH} = {hashes[0]}L" if hashes else "false"
    return f"({_build_hash_predicate(hashes[::2])} OR {_build_hash_predicate(hashes[1::2])})"
