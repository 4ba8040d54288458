"""DuckDB SQL for the only query in ``one_class`` that involves no random sampling."""

from mulescope.queries.evaluation_sql import unpivot_features_sql
from mulescope.queries.pooled_sql import POOLED_PROFILE
from mulescope.schemas import POOLED_FEATURES

_SCALED = ", ".join(
    f"max((value - mean) / deviation) FILTER (feature = '{name}') AS {name}"
    for name in POOLED_FEATURES
)

STANDARDIZE_PROFILES = f"""
WITH cells AS MATERIALIZED ({unpivot_features_sql(f"({POOLED_PROFILE})", POOLED_FEATURES, "cohort, acct")}),
scaling AS (
    SELECT feature, avg(value) AS mean,
        if(stddev_pop(value) > 1e-11 * greatest(1, abs(mean)), stddev_pop(value), 1) AS deviation
    FROM cells WHERE cohort = 'alert' GROUP BY feature
)
SELECT cohort, acct, {_SCALED} FROM cells JOIN scaling USING (feature) GROUP BY cohort, acct
"""
