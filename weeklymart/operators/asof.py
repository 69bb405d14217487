"""As-of join: match each row to the version of its key that was in effect at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.running import running_maxima
from weeklymart.sources.scratch import materialize


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `version`, a struct of `time_col` and `value_cols` from the key's latest version at or before the row's time.

    Ties are broken by `value_cols`, and the struct is null if no version matches. To avoid joining each row to every
    version of its key, both sides are reduced to distinct (key, time) pairs and the latest version is forward-filled.
    """
    candidates = versions.select(
        key, time_col, F.struct(time_col, *value_cols).alias("offered")
    )
    timeline = (
        df.select(key, time_col)
        .distinct()
        .unionByName(candidates, allowMissingColumns=True)
        .filter(~any_null(key, time_col))
        .groupBy(key, time_col)
        .agg(F.max("offered").alias("offered"))
    )
    effective_versions = running_maxima(
        timeline, {"version": F.col("offered")}, [time_col], [key]
    ).drop("offered")
    return join_lookup(
        df, materialize(effective_versions, "versions"), [key, time_col], "left"
    )
