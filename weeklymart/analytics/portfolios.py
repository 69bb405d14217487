"""Portfolio analytics: a momentum backtest and a minimum-variance portfolio for each watch list."""

from __future__ import annotations

import sys
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.analytics.risk import WEEKS_PER_YEAR
from weeklymart.operators.frames import evaluate_once, union_all
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.running import running_sums
from weeklymart.operators.series import (
    collect_series_arrays,
    calendar_week_window,
    has_consecutive_prior_weeks,
    lag_in_series,
)
from weeklymart.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_OBSERVATIONS = 26
# Convergence tolerance: a portfolio is optimal once no other can lower the risk by more than this.
RISK_TOLERANCE = 1e-10
# Longer lists use the distributed solver, which collects this many candidates per iteration.
MEMBERS_AT_ONCE = 1_000
_MIXES = "list_id long, symbol string, observations long, weight double, least_risk double, equal_weight_risk double"


def momentum_backtest(
    closes_df: DataFrame,
    num_portfolios: int = 5,
    from_weeks: int = 53,
    to_weeks: int = 5,
) -> DataFrame:
    """Compute weekly returns and cumulative growth of equal-sized portfolios, ranked from lowest to highest momentum.

    A company is eligible if it has a close in the previous week. It is ranked by its return from `from_weeks` to
    `to_weeks` ago, which avoids look-ahead bias. A member with no close in the holding week contributes a return of 0;
    a portfolio with no closes that week is omitted.
    """

    def lagged_close(weeks_ago: int) -> Column:
        # Offset by one because the current row is the week before the holding week.
        return F.max("close_price").over(
            calendar_week_window(weeks_ago - 1, weeks_ago - 1)
        )

    signals_df = closes_df.select(
        "company_id",
        F.date_add("week_start", 7).alias("week"),
        (lagged_close(to_weeks) / lagged_close(from_weeks)).alias("signal"),
        (lagged_close(0) / F.col("close_price") - 1).alias("earned"),
    )
    signals_df = materialize(
        signals_df.filter(F.isnotnull("signal")).withColumnRenamed(
            "week", "week_start"
        ),
        "signals",
    )
    ranked_df = running_sums(
        signals_df, {"place": F.lit(1)}, ["signal", "company_id"], ["week_start"]
    )
    # The counts have one row per calendar week, so they are small enough to broadcast.
    with_counts_df = ranked_df.join(
        F.broadcast(signals_df.groupBy("week_start").count()), "week_start"
    )
    assigned_df = with_counts_df.withColumn(
        "portfolio", F.expr(f"int(1 + {num_portfolios:d} * (place - 1) div count)")
    )

    is_retained = has_consecutive_prior_weeks() & (
        lag_in_series("portfolio") == F.col("portfolio")
    )
    weekly_df = (
        assigned_df.withColumn("stayed", is_retained)
        .groupBy("week_start", "portfolio")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") - F.count_if("stayed")).alias("entrants"),
            (F.sum("earned") / F.count("*")).alias("portfolio_return"),
        )
        .filter(F.isnotnull("portfolio_return"))
    )
    cumulative_window = Window.partitionBy("portfolio").orderBy("week_start")
    return weekly_df.withColumn(
        "growth", F.product(1 + F.col("portfolio_return")).over(cumulative_window)
    )


def minimum_variance_portfolios(
    universe_df: DataFrame, returns_df: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute long-only minimum-variance weights per watch list, with optimal and equal-weight annualised volatility.

    Members are the list's symbols with at least `MIN_OBSERVATIONS` returns, using each symbol's lowest company id.
    Only weeks in which every member has a return are used; lists with fewer than `MIN_OBSERVATIONS` such weeks are
    omitted. A task holds one list in memory at a time, and lists with more than `MEMBERS_AT_ONCE` members are
    distributed across tasks.
    """
    series_df = collect_series_arrays(returns_df, "weekly_return").filter(
        F.size("weeks") >= MIN_OBSERVATIONS
    )
    min_ids_df = companies.groupBy("symbol").agg(
        F.min("company_id").alias("company_id")
    )
    symbol_series_df = materialize(
        series_df.join(min_ids_df, "company_id").drop("company_id"), "series"
    )
    memberships_df = universe_df.select("list_id", "symbol").distinct()
    sizes_df = (
        join_lookup(memberships_df, symbol_series_df.select("symbol"), ["symbol"])
        .groupBy("list_id")
        .count()
    )
    long_lists_df = materialize(
        sizes_df.filter(F.col("count") > MEMBERS_AT_ONCE).toDF("long_id", "size"),
        "long-lists",
    )
    short_lists_df = memberships_df.join(
        F.broadcast(long_lists_df),
        F.col("list_id").eqNullSafe(F.col("long_id")),
        "anti",
    )
    portfolio_dfs = [
        join_lookup(short_lists_df, symbol_series_df, ["symbol"])
        .groupBy("list_id")
        .applyInArrow(_mix_of_list, _MIXES)
    ]
    for list_id, size in long_lists_df.collect():
        members = join_lookup(
            memberships_df.filter(F.col("list_id").eqNullSafe(list_id)),
            symbol_series_df,
            ["symbol"],
        )
        week_counts_df = (
            members.select(F.explode(F.array_distinct("weeks")).alias("week"))
            .groupBy("week")
            .count()
        )
        common_weeks = sorted(
            row.week for row in week_counts_df.filter(F.col("count") == size).collect()
        )
        if len(common_weeks) >= MIN_OBSERVATIONS:
            portfolio_dfs.append(_optimise_list_distributed(members, common_weeks))
    return union_all(portfolio_dfs)


def min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm point in the convex hull of the rows (Wolfe, 1976).

    No covariance matrix is needed, so the rows may be linearly dependent and may outnumber the columns.
    """
    weights = np.zeros(len(points))
    weights[np.linalg.norm(points, axis=1).argmin()] = 1
    while True:
        current_point = weights @ points
        gradient = points @ current_point
        norm = np.linalg.norm(current_point)
        if not norm**2 - gradient.min() > RISK_TOLERANCE * norm:
            return weights
        next_weights = _optimise_active_set(
            points, weights, np.union1d(np.flatnonzero(weights), gradient.argmin())
        )
        if not np.linalg.norm(next_weights @ points) < norm:
            return weights
        weights = next_weights


def _optimise_active_set(
    points: np.ndarray, weights: np.ndarray, active_set: np.ndarray
) -> np.ndarray:
    """Step towards the active set's minimum-norm weights, dropping each point whose weight would become negative."""
    weights = weights.copy()
    while True:
        base_point = points[active_set[0]]
        coefficients = np.linalg.lstsq(
            (points[active_set[1:]] - base_point).T, -base_point
        )[0]
        target = np.append(1 - coefficients.sum(), coefficients)
        current = weights[active_set]
        if (target >= 0).all():
            weights[active_set] = target
            return weights
        step_limits = np.divide(
            current,
            current - target,
            out=np.full(len(current), np.inf),
            where=target < 0,
        )
        weights[active_set] = np.maximum(
            current + step_limits.min() * (target - current), 0
        )
        weights[active_set[step_limits.argmin()]] = 0
        active_set = np.delete(active_set, step_limits.argmin())


def _optimise_list_distributed(
    members: DataFrame, common_weeks: list[date]
) -> DataFrame:
    """Run Wolfe's algorithm, using the executors to find the candidates with the lowest gradient.

    Only those candidates and the active set are held on the driver.
    """

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    returns = F.transform(
        F.lit(common_weeks),
        lambda week: F.get("values", F.array_position("weeks", week).cast("int") - 1),
    )
    members = evaluate_once(
        evaluate_once(members, "returns", returns),
        "mean",
        array_sum(F.col("returns")) / len(common_weeks),
    )
    point = F.transform(
        "returns",
        lambda value: (value - F.col("mean"))
        * (WEEKS_PER_YEAR / (len(common_weeks) - 1)) ** 0.5,
    )
    points_df = materialize(
        members.select("list_id", "symbol", point.alias("point")), "points"
    )
    means = points_df.select(F.posexplode("point")).groupBy("pos").avg("col").collect()
    current_point = centroid = np.array([mean for _, mean in sorted(means)])

    active_points, weights, risk = {}, {}, np.inf
    while True:
        gradient = array_sum(
            F.zip_with("point", F.lit(current_point), lambda x, y: x * y)
        ).alias("slope")
        candidates = (
            points_df.select("symbol", "point", gradient)
            .orderBy("slope", "symbol")
            .take(MEMBERS_AT_ONCE)
        )
        if active_points and not risk**2 - candidates[0].slope > RISK_TOLERANCE * risk:
            break
        working_set = dict(
            sorted(
                (active_points | {row.symbol: row.point for row in candidates}).items()
            )
        )
        matrix = np.array(list(working_set.values()))
        next_weights = min_norm_weights(matrix)
        if active_points and not np.linalg.norm(next_weights @ matrix) < risk:
            break
        weights = {
            symbol: float(weight)
            for symbol, weight in zip(working_set, next_weights, strict=True)
            if weight
        }
        active_points = {symbol: working_set[symbol] for symbol in weights}
        current_point = next_weights @ matrix
        risk = float(np.linalg.norm(current_point))

    weights_df = points_df.sparkSession.createDataFrame(
        list(weights.items()), "symbol string, weight double"
    )
    return points_df.join(F.broadcast(weights_df), "symbol", "left").select(
        "list_id",
        "symbol",
        F.lit(len(common_weeks)).cast("long").alias("observations"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.lit(risk).alias("least_risk"),
        F.lit(float(np.linalg.norm(centroid))).alias("equal_weight_risk"),
    )


def _mix_of_list(members: pa.Table) -> pa.Table:
    members = members.sort_by("symbol")
    weeks = members["weeks"].to_numpy()
    values = members["values"].to_numpy()
    common_weeks = reduce(np.intersect1d, weeks)
    weights = np.zeros(len(members))
    risks = (0.0, 0.0)
    if has_enough_observations := len(common_weeks) >= MIN_OBSERVATIONS:
        returns = np.array(
            [
                series[np.searchsorted(dates, common_weeks)]
                for dates, series in zip(weeks, values, strict=True)
            ]
        )
        # Centre and scale the returns so that the norm of a weighted sum of rows is its annualised volatility.
        points = (returns - returns.mean(axis=1, keepdims=True)) * np.sqrt(
            WEEKS_PER_YEAR / (len(common_weeks) - 1)
        )
        weights = min_norm_weights(points)
        risks = np.linalg.norm([weights @ points, points.mean(axis=0)], axis=1)
    results = {
        "observations": len(common_weeks),
        "weight": weights,
        "least_risk": risks[0],
        "equal_weight_risk": risks[1],
    }
    columns = {name: np.full(len(members), value) for name, value in results.items()}
    portfolio = pa.table(
        {"list_id": members["list_id"], "symbol": members["symbol"], **columns}
    )
    return portfolio if has_enough_observations else portfolio[:0]
