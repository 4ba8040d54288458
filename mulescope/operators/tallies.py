"""Mergeable pre-aggregates (*tallies*) used to compute both account profiles.

Each leg is counted once per *facet*, or grouping dimension: day, hour, counterparty and channel.
A tally's *measures* are ``out_legs`` and ``in_legs``, plus amount and flag aggregates for the day
facet only. *Terms* are expressions over a fully merged tally, such as 1 for a day with a payment.
Every feature is derived from per-account aggregates of measures and terms, so a profile needs no
join, window or sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mulescope.functions.clock import hour_of_day
from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.totals import (
    MAX,
    MIN,
    SQUARED_DEVIATIONS,
    SUM,
    AggregateSpec,
    get_initial_exprs,
    filter_aggregate,
    pooled,
)
from mulescope.plans.skew import SALT, SaltedRows

DAY, HOUR, COUNTERPARTY, CHANNEL = FACETS = (
    "txn_date",
    "txn_hour",
    "counterparty",
    "channel_type",
)
# Grouping columns that identify a tally within an account. Other facets' columns are null.
LABELS = ("facet", *FACETS)

SIDES = ("out", "in")
BOTH_SIDES = "(out_legs + in_legs)"


def is_facet(facet: str) -> str:
    """Return a SQL predicate matching the tallies of the given facet."""
    return f"facet = {FACETS.index(facet)}"


def with_hours(legs: DataFrame) -> DataFrame:
    """Add the hour column if missing; it is cheaper to shuffle than the full time."""
    return (
        legs if HOUR in legs.columns else legs.withColumn(HOUR, hour_of_day("txn_time"))
    )


def sum_where(value: str, condition: str) -> AggregateSpec:
    """Build an aggregate that sums ``value`` over the tallies matching ``condition``."""
    return AggregateSpec(f"if({condition}, {value}, 0)", SUM)


def total(legs: str, facet: str = DAY) -> AggregateSpec:
    """Build an aggregate that counts the given legs; each facet covers every leg exactly once."""
    return sum_where(legs, is_facet(facet))


def distinct(facet: str, legs: str) -> AggregateSpec:
    """Build an aggregate that counts a facet's distinct non-null values among the given legs."""
    return sum_where("1L", f"{facet} IS NOT NULL AND {legs} > 0")


def day_terms(prefix: str, legs: str, late_days: int) -> dict[str, AggregateSpec]:
    """Build aggregates for the legs' ``first`` and ``last`` day and the ``late_legs_expr`` slots.

    Each of the final ``late_days`` days has a different remainder modulo ``late_days`` and is the
    latest day with that remainder, so one slot per remainder is enough for any last day. A slot
    packs the day and its leg count as ``day * 2^32 + count``. Days that share a slot are
    ``late_days`` apart, so the capacity is ``late_days * 2^32`` legs per account per day.
    """
    day_expr = f"if({legs} > 0, txn_date, NULL)"
    terms = {
        f"{prefix}_first": AggregateSpec(day_expr, MIN),
        f"{prefix}_last": AggregateSpec(day_expr, MAX),
    }
    for slot in range(late_days):
        packed_expr = f"if(pmod(txn_date, {late_days}) = {slot}, (bigint({day_expr}) << 32) + {legs}, NULL)"
        terms[f"{prefix}_slot{slot}"] = AggregateSpec(packed_expr, MAX)
    return terms


def late_legs_expr(prefix: str, late_days: int) -> str:
    """Return SQL that counts legs in the ``late_days`` days ending on the last active day.

    Requires the aggregates from ``day_terms``.
    """

    def build_slot_count_expr(slot: int) -> str:
        slot_day = f"{prefix}_last - pmod({prefix}_last - {slot}L, {late_days})"
        return f"greatest(try_subtract({prefix}_slot{slot}, ({slot_day}) << 32), 0)"

    return " + ".join(map(build_slot_count_expr, range(late_days)))


def hour_terms(
    prefix: str, legs: str, night_condition: str
) -> dict[str, AggregateSpec]:
    """Build aggregates for the legs' ``night_count`` and the inputs to ``hour_entropy_expr``."""
    is_active_hour = f"txn_hour IS NOT NULL AND {legs} > 0"
    return {
        f"{prefix}_night_count": sum_where(legs, night_condition),
        f"{prefix}_timed": sum_where(legs, is_active_hour),
        f"{prefix}_hour_logs": sum_where(f"{legs} * log2({legs})", is_active_hour),
    }


def hour_entropy_expr(prefix: str) -> str:
    """Return SQL for the entropy of valid hours in bits, which is 0 if there are none.

    Requires the aggregates from ``hour_terms``.
    """
    count_col = f"{prefix}_timed"
    return f"greatest(({count_col} * log2({count_col}) - {prefix}_hour_logs) / greatest({count_col}, 1), 0D)"


@dataclass(frozen=True)
class ProfileSpec:
    """Specification of a per-account feature table.

    ``keys`` identify a row and include ``account``. ``measured_amount`` is the per-leg amount
    expression used for the mean, min, max and variance; nulls are skipped. ``statistics`` are SQL
    expressions over the aggregates, and ``features`` can reference both. Spark prunes any column
    that no feature uses.
    """

    keys: Sequence[str]
    facets: Sequence[str]
    measured_amount: str
    terms: Mapping[str, AggregateSpec]
    statistics: Mapping[str, str]
    features: Mapping[str, str]

    @property
    def measures(self) -> dict[str, AggregateSpec]:
        """The aggregates computed over the legs of each tally."""
        measures = {}
        for side, side_filter in zip(SIDES, ("is_out", "NOT is_out"), strict=True):
            daily_filter = f"{is_facet(DAY)} AND {side_filter}"
            side_aggs = {
                f"{side}_legs": filter_aggregate("count(*)", side_filter),
                f"{side}_sum": f"coalesce({filter_aggregate('sum(txn_amt)', daily_filter)}, 0D)",
                f"{side}_other_bank_count": filter_aggregate(
                    "count(*)", f"{daily_filter} AND is_other_bank = 1"
                ),
                f"{side}_unknown_count": filter_aggregate(
                    "count(*)", f"{daily_filter} AND is_unk = 1"
                ),
            }
            measures |= {
                name: AggregateSpec(agg_expr, SUM)
                for name, agg_expr in side_aggs.items()
            }
        count_expr, sum_expr, variance_expr, min_expr, max_expr = (
            filter_aggregate(f"{function}({self.measured_amount})", is_facet(DAY))
            for function in ("count", "sum", "var_pop", "min", "max")
        )
        return measures | {
            "amounts": AggregateSpec(count_expr, SUM),
            "amount_sum": AggregateSpec(sum_expr, SUM),
            "amount_squares": AggregateSpec(
                f"{variance_expr} * {count_expr}", SQUARED_DEVIATIONS
            ),
            "amount_min": AggregateSpec(min_expr, MIN),
            "amount_max": AggregateSpec(max_expr, MAX),
        }

    def of(self, legs: SaltedRows) -> DataFrame:
        """Compute the keys and features for every account in ``legs``."""
        return self.describe(self.totals(legs.shuffled()))

    def tally(self, legs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Pre-aggregate legs by key, any ``extra_keys``, and each value of each facet."""
        facet_ids = ", ".join(str(FACETS.index(facet)) for facet in self.facets)
        facet_exprs = {
            facet: f"if({is_facet(facet)}, {facet}, NULL)" for facet in self.facets
        }
        # Unused facets become typed nulls, so their columns are pruned from the scan.
        facet_exprs |= {
            facet: f"if(false, {facet}, NULL)"
            for facet in FACETS
            if facet not in facet_exprs
        }
        return (
            with_hours(legs)
            .selectExpr("*", f"explode(array({facet_ids})) AS facet")
            .groupBy(
                *self.keys, *extra_keys, "facet", *formulas_to_columns(facet_exprs)
            )
            .agg(*formulas_to_columns(get_initial_exprs(self.measures)))
        )

    def pool(self, tallies: DataFrame) -> DataFrame:
        """Roll up fully merged tallies into one row of aggregates per key."""
        with_terms = tallies.select(
            "*", *formulas_to_columns(get_initial_exprs(self.terms))
        )
        return with_terms.groupBy(*self.keys).agg(
            *formulas_to_columns(pooled(self.measures | self.terms))
        )

    def totals(self, legs: DataFrame) -> DataFrame:
        """Aggregate legs per key, without reshuffling legs already partitioned by account and salt.

        Salted accounts produce partial tallies. The first aggregation stage keeps their grouping
        columns and merges them across salts, and their terms are evaluated afterwards. Unsalted
        accounts are already reduced to a single row by that stage.
        """
        term_exprs = get_initial_exprs(self.terms)
        merge_aggs = formulas_to_columns(pooled(self.measures | self.terms))
        if SALT not in legs.columns:
            return self.pool(self.tally(legs))
        salted_group_exprs = {name: f"if({SALT} > 0, {name}, NULL)" for name in LABELS}
        final_term_exprs = {
            name: f"if(facet IS NULL, {name}, {term})"
            for name, term in term_exprs.items()
        }
        return (
            self.tally(legs, [SALT])
            .select("*", *formulas_to_columns(term_exprs))
            .groupBy(*self.keys, *formulas_to_columns(salted_group_exprs))
            .agg(*merge_aggs)
            .select(*self.keys, *self.measures, *formulas_to_columns(final_term_exprs))
            .groupBy(*self.keys)
            .agg(*merge_aggs)
        )

    def describe(
        self, totals: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Derive the features from ``totals``, keeping the keys and any ``passthrough_cols``."""
        stats_df = totals.select("*", *formulas_to_columns(self.statistics))
        return stats_df.select(
            *self.keys, *passthrough_cols, *formulas_to_columns(self.features)
        )
