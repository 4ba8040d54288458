"""Update profiles incrementally from stored state, without rereading historical transfers.

The state consists of two keyed tables. ``totals`` has one fixed-size row of running totals per
profile. ``tallies`` has one narrow row per profile and day, hour, counterparty or channel, and is
used to compute a batch's delta for each term. A batch reads and writes only the rows affected by its
legs: a transfer to a hub touches one of its days and counterparties, not its full history.

An account's tallies are stored in one file, written by the task that aggregates them. Its totals
are computed from that file, so only one row of totals is shuffled. A hub's counterparty tallies
are unbounded, so they are distributed across additional files.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns, record
from mulescope.operators.tallies import (
    COUNTERPARTY,
    DAY,
    FACETS,
    LABELS,
    ProfileSpec,
    is_facet,
    with_hours,
)
from mulescope.operators.totals import (
    SUM,
    AggregateSpec,
    added,
    get_initial_exprs,
    pooled,
)
from mulescope.plans.scratch import materialize, materialize_with_metric
from mulescope.plans.sizes import is_broadcastable
from mulescope.plans.skew import SaltedRows
from mulescope.sources.store import Transaction, estimate_file_count, hash_bucket_expr

TOTALS = "totals"
TALLIES = "tallies"

# A tally's labels as a single non-null string key. Null and empty values are encoded differently.
_LABEL = f"concat_ws(':', {', '.join(f'string({label})' for label in LABELS)}) AS label"
_HAS_COUNTERPARTY = f"startswith(label, '{FACETS.index(COUNTERPARTY)}:')"
_COUNTERPARTY_FROM_LABEL = (
    f"if({_HAS_COUNTERPARTY}, substring(label, 3), NULL) AS {COUNTERPARTY}"
)

_FILE = "_file"
_FILES_PER_HUB_FILE = 4


def upsert_legs(
    transaction: Transaction, spec: ProfileSpec, legs: SaltedRows
) -> DataFrame:
    """Merge legs into the state and return the full updated profile for each affected key.

    ``is_new`` follows the key columns and marks profiles that had no legs before. The rows are
    clustered by key, as ``Transaction.upsert_clustered`` requires.
    """
    if transaction.store.has(TOTALS):
        totals = _merge_with_stored(transaction, spec, legs)
    else:
        tallies = _upsert_tallies(transaction, spec, _compute_batch_tallies(spec, legs))
        totals = spec.pool(tallies).withColumn("is_new", F.lit(True))
    transaction.upsert(TOTALS, totals, spec.keys)
    return spec.describe(transaction.last_written(TOTALS), ["is_new"])


def _label_hash_expr(spec: ProfileSpec) -> str:
    return f"xxhash64({', '.join(spec.keys)}, label)"


def _repartition_by_file(
    df: DataFrame, spec: ProfileSpec, legs: SaltedRows
) -> DataFrame:
    """Repartition a batch's legs or tallies by output file, adding the file index as ``_FILE``."""
    if is_broadcastable(legs.rows):
        return df.withColumn(_FILE, F.lit(0)).repartition("account")
    num_files = estimate_file_count(df.sparkSession, legs.size)
    is_hub = legs.divided().is_hot
    file_idx = F.expr(hash_bucket_expr("xxhash64(account)", num_files))
    if is_hub is not None:
        num_hub_files = math.ceil(num_files / _FILES_PER_HUB_FILE)
        hub_file_idx = num_files + F.expr(
            hash_bucket_expr(_label_hash_expr(spec), num_hub_files)
        )
        file_idx = F.when(is_hub & F.expr(_HAS_COUNTERPARTY), hub_file_idx).otherwise(
            file_idx
        )
        num_files += num_hub_files
    return df.withColumn(_FILE, file_idx).repartitionById(num_files, _FILE)


def _compute_batch_tallies(spec: ProfileSpec, legs: SaltedRows) -> DataFrame:
    """Compute a batch's tallies, partitioned by output file.

    Hubs are pre-aggregated, and their tallies are shuffled with the other legs as a ``whole`` struct.
    """
    keys = spec.keys
    columns = [*LABELS, *spec.measures]
    split_legs = legs.divided()
    df = with_hours(split_legs.ordinary)
    if split_legs.hot is None:
        tallies = spec.tally(_repartition_by_file(df, spec, legs), [_FILE])
        return tallies.selectExpr(*keys, *columns, _LABEL)
    tally_struct = F.struct(*columns).alias("whole")
    hub_tallies = spec.tally(split_legs.hot).select(*keys, F.expr(_LABEL), tally_struct)
    df = _repartition_by_file(
        df.unionByName(hub_tallies, allowMissingColumns=True), spec, legs
    )
    tallies = spec.tally(df, [_FILE, "whole"]).filter(
        "whole IS NULL OR whole.facet = facet"
    )
    output_exprs = {
        name: f"if(whole IS NULL, {name}, whole.{name})" for name in columns
    }
    return tallies.select(*keys, *formulas_to_columns(output_exprs)).selectExpr(
        "*", _LABEL
    )


def _upsert_tallies(
    transaction: Transaction, spec: ProfileSpec, tallies: DataFrame
) -> DataFrame:
    """Upsert tallies already partitioned by output file, and read them back with all columns.

    The key hash has 38 bits for the account, then 2 for the facet and 24 for the full key.
    """
    keys = [*spec.keys, "label"]
    df = tallies.drop(COUNTERPARTY)
    account_bits = "xxhash64(account) >> 26 << 26"
    facet_bits = "bigint(left(label, 1)) << 24"
    key_hash = f"({account_bits}) | ({facet_bits}) | {hash_bucket_expr(_label_hash_expr(spec), 2**24)}"
    passthrough_cols = [
        name
        for name in df.columns
        if name not in {*keys, DAY, *_get_stored_measures(spec)}
    ]
    written = transaction.upsert_clustered(
        TALLIES, df, keys, [DAY], key_hash, passthrough_cols
    )
    return written.selectExpr("*", _COUNTERPARTY_FROM_LABEL)


def _get_stored_measures(spec: ProfileSpec) -> dict[str, AggregateSpec]:
    """Return the measures that the terms depend on. The others are stored only in the totals."""
    uses_amounts = any("amount" in term.formula for term in spec.terms.values())
    return {
        name: measure
        for name, measure in spec.measures.items()
        if name.endswith("_legs") or (uses_amounts and name.startswith("amount"))
    }


def _merge_with_stored(
    transaction: Transaction, spec: ProfileSpec, legs: SaltedRows
) -> DataFrame:
    """Upsert the tallies affected by a batch and return the updated totals for its keys."""
    store = transaction.store
    keys = list(spec.keys)
    stored_measures = _get_stored_measures(spec)
    # Sorting by key improves compression, both here and in the next shuffle.
    batch = (
        _compute_batch_tallies(spec, legs)
        .drop(COUNTERPARTY)
        .sortWithinPartitions(*keys, "label")
    )
    batch, first_day = materialize_with_metric(batch, F.min(DAY))
    # Stored tallies are ordered by day, so the scan skips those that predate the batch.
    is_recent = F.col(DAY).isNull() | (F.col(DAY) >= F.lit(first_day))
    stored = store.lookup(TALLIES, batch, is_recent, legs.size)
    previous = stored.select(*keys, "label", F.struct(*stored_measures).alias("a"))
    labels = [label for label in LABELS if label != COUNTERPARTY]
    batch_struct = F.struct(*labels, *spec.measures).alias("b")
    combined = batch.select(*keys, "label", batch_struct).unionByName(
        previous, allowMissingColumns=True
    )
    # Unlike a join, a groupBy can preserve the partitioning by output file.
    pairs = (
        _repartition_by_file(combined, spec, legs)
        .groupBy(*keys, "label", _FILE)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in "ab"))
        .filter("b IS NOT NULL")
    )
    merged = pairs.select(
        "*",
        *[f"b.{label}" for label in labels],
        *formulas_to_columns(added(stored_measures)),
    )
    pairs = _upsert_tallies(transaction, spec, merged).drop(*stored_measures)

    # Sum terms contribute their delta. Other terms can only be superseded, so they emit the new value.
    old_terms = record(
        {name: t.formula for name, t in spec.terms.items() if t.merge == SUM}
    )
    delta_exprs = get_initial_exprs(spec.terms) | {
        name: f"{term.formula} - if(a IS NULL, 0, old.{name})"
        for name, term in spec.terms.items()
        if term.merge == SUM
    }
    with_old_terms = pairs.select("*", "a.*").selectExpr(
        *pairs.columns, f"{old_terms} AS old"
    )
    tallies = with_old_terms.select("*", *formulas_to_columns(added(stored_measures)))

    aggregates = spec.measures | spec.terms
    deltas = (
        tallies.select(*keys, "b", *formulas_to_columns(delta_exprs))
        .select("*", "b.*")
        .groupBy(*keys)
        .agg(F.expr(record(pooled(aggregates))).alias("b"))
    )
    stored_totals = store.lookup(TOTALS, batch.filter(is_facet(spec.facets[0])))
    joined = deltas.join(
        stored_totals.select(*keys, F.struct(*aggregates).alias("a")), keys, "left"
    )
    return joined.select(
        *keys, *formulas_to_columns(added(aggregates) | {"is_new": "a IS NULL"})
    )
