"""Anomaly scoring of staged bars against per-symbol baselines computed from the mart.

Each bar is described by a few log-based signals. The median and spread of each signal are estimated per symbol from
its valid stored bars and shrunk toward the market baseline, so symbols with little or no history can also be scored.
A bar's score is the largest absolute robust z-score among its signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.functions.dates import week_start
from weeklymart.functions.numbers import first_violated_bar_rule
from weeklymart.operators.joins import join_lookup, sample_for_skew
from weeklymart.operators.latest import max_row_per_key
from weeklymart.operators.series import dated_facts
from weeklymart.operators.star import with_company
from weeklymart.schemas import BAR_COLUMNS, MEASURES
from weeklymart.session import run_concurrently
from weeklymart.sources.scratch import materialize

REVIEW_THRESHOLD = 8.0
# Weight of the market prior, expressed in weeks of a symbol's own history.
MARKET_PRIOR_WEEKS = 8
MIN_SPREAD = 0.005

_STANDARD_NORMAL_IQR = 1.349
_SYMBOL_WEEK = ["symbol", "week_start"]
_LEARNED_SIGNALS = ("move", "range", "body", "volume")
_BASELINE_COLUMNS = [
    f"{signal}_{statistic}"
    for signal in _LEARNED_SIGNALS
    for statistic in ("median", "spread")
]


def score_bars(
    prices: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return every staged row with its `anomaly_score`, the top-scoring `main_signal`, `broken_rule` and `needs_review`.

    The signals are `level` (close vs. the latest stored closes), `jump` (close vs. the neighbouring weeks),
    `range` (high vs. low), `body` (close vs. open) and `volume`. A bar with no reference data scores 0.
    """
    violated_rule = first_violated_bar_rule()
    valid_facts = dated_facts(facts.filter(violated_rule.isNull()), dates)
    stored_bars = with_company(
        valid_facts, companies.filter(F.isnotnull("symbol")), ["symbol"]
    )
    history = materialize(
        max_row_per_key(stored_bars, _SYMBOL_WEEK, ["week_date", *MEASURES]), "history"
    )
    staged = prices.withColumns(
        {"week_start": week_start("week_date"), "broken_rule": violated_rule}
    )
    baselines, reference_closes = run_concurrently(
        prices.sparkSession,
        lambda: materialize(_compute_baselines(history), "bar-norms"),
        lambda: materialize(_get_reference_closes(history, staged), "anchor-closes"),
    )

    with_references = join_lookup(staged, reference_closes, _SYMBOL_WEEK, "left")
    market = baselines.select(
        F.struct(
            *(F.percentile_approx(name, 0.5).alias(name) for name in _BASELINE_COLUMNS)
        )
    ).scalar()
    scores = (
        F.struct(score.alias("score"), F.lit(signal).alias("signal"))
        for signal, score in _signal_scores().items()
    )
    score = F.coalesce("worst.score", F.lit(0.0))
    return (
        join_lookup(
            with_references, baselines, ["symbol"], "left", sample_for_skew(staged)
        )
        .withColumn("market", market)
        .withColumns(
            {
                "log_close": _log("close_price"),
                **_intrabar_signals(),
                **_blended_baselines(),
            }
        )
        .withColumn("worst", F.greatest(*scores))
        .select(
            *BAR_COLUMNS,
            "run_no",
            score.alias("anomaly_score"),
            F.when(F.isnotnull("worst.score"), F.col("worst.signal")).alias(
                "main_signal"
            ),
            "broken_rule",
            (F.isnotnull("broken_rule") | (score >= threshold)).alias("needs_review"),
        )
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute the number of stored `weeks` and the median and spread of each learned signal, per symbol."""
    weeks_apart = (
        F.datediff("week_start", F.lag("week_start").over(_symbol_window())) / 7
    )
    move = F.ln(
        F.col("close_price") / F.lag("close_price").over(_symbol_window())
    ) / F.sqrt(weeks_apart)
    statistics = []
    for signal in _LEARNED_SIGNALS:
        quartiles = F.percentile(signal, [0.25, 0.5, 0.75])
        spread = F.hypot(
            (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, MIN_SPREAD
        )
        statistics += [
            quartiles[1].alias(f"{signal}_median"),
            spread.alias(f"{signal}_spread"),
        ]
    signals = history.withColumns({"move": move, **_intrabar_signals()})
    return signals.groupBy("symbol").agg(F.count("*").alias("weeks"), *statistics)


def _get_reference_closes(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the latest stored closes and the neighbouring weeks' closes for each staged symbol and week."""
    stored_closes = history.select(
        *_SYMBOL_WEEK, F.col("close_price").alias("stored_close")
    )
    staged_closes = staged.filter(~any_null(*_SYMBOL_WEEK)).select(
        *_SYMBOL_WEEK,
        F.when(F.isnull("broken_rule"), F.col("close_price")).alias("staged_close"),
        F.lit(True).alias("is_staged"),
    )
    stored = _reference_close(F.col("stored_close"))
    stored_or_staged = _reference_close(F.coalesce("stored_close", "staged_close"))
    cumulative_window = _symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = _symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        stored_closes.unionByName(staged_closes, allowMissingColumns=True)
        .groupBy(*_SYMBOL_WEEK)
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("stored_close", "staged_close", "is_staged")
            )
        )
        .select(
            *_SYMBOL_WEEK,
            "is_staged",
            F.last(stored, ignorenulls=True).over(cumulative_window).alias("stored"),
            F.last(stored_or_staged, ignorenulls=True)
            .over(preceding_window)
            .alias("before"),
            F.lead(stored_or_staged).over(_symbol_window()).alias("after"),
        )
        .select(
            "*",
            F.lag("stored", 2).over(_symbol_window()).alias("stored_earlier"),
            F.lag("before").over(_symbol_window()).alias("second_before"),
        )
        .filter(F.col("is_staged"))
        .drop("is_staged")
    )


def _intrabar_signals() -> dict[str, Column]:
    return {
        # Ranges are right-skewed; without the square root, every volatile week would look like an outlier.
        "range": F.sqrt(F.abs(_log("high_price") - _log("low_price"))),
        "body": _log("close_price") - _log("open_price"),
        "volume": _log("stock_volume"),
    }


def _blended_baselines() -> dict[str, Column]:
    """Shrink each symbol's baselines toward the market's, except median volume, which is specific to the symbol."""
    symbol_weight = F.col("weeks") / (F.col("weeks") + MARKET_PRIOR_WEEKS)
    priors = {
        name: F.col(f"market.{name}")
        for name in _BASELINE_COLUMNS
        if name != "volume_median"
    }
    return {
        name: F.coalesce(prior + symbol_weight * (F.col(name) - prior), prior)
        for name, prior in priors.items()
    }


def _signal_scores() -> dict[str, Column]:
    z_scores = {
        signal: F.abs(F.col(signal) - F.col(f"{signal}_median"))
        / F.col(f"{signal}_spread")
        for signal in ("range", "body", "volume")
    }
    moves = {
        "level": _min_weekly_move("stored", "stored_earlier"),
        "jump": _min_weekly_move("before", "second_before", "after"),
    }
    return z_scores | {
        signal: move / F.col("move_spread") for signal, move in moves.items()
    }


def _min_weekly_move(*reference_columns: str) -> Column:
    """Return the minimum absolute log return, scaled to one week, across references so one bad close is tolerated."""
    moves = []
    for reference in reference_columns:
        weeks_apart = F.greatest(
            F.abs(F.datediff("week_start", f"{reference}.week_start")) / 7, F.lit(1)
        )
        moves.append(
            F.abs(F.col("log_close") - F.col(f"{reference}.log_close"))
            / F.sqrt(weeks_apart)
        )
    return F.least(*moves)


def _reference_close(close: Column) -> Column:
    return F.when(
        close.isNotNull(), F.struct("week_start", F.ln(close).alias("log_close"))
    )


def _log(measure: str) -> Column:
    """Return the natural log, clamping zero, negative and infinite inputs so they are still scored as outliers."""
    return F.when(
        F.isnotnull(measure),
        F.ln(F.least(F.greatest(measure, F.lit(1e-9)), F.lit(1e18))),
    )


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("week_start")
