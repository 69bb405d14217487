"""Tables maintained from the live daily feed. Corrections can be arbitrarily late, so neither stream has a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weeklymart.functions.conditions import any_null
from weeklymart.functions.dates import week_start
from weeklymart.functions.numbers import is_valid_price
from weeklymart.operators.bars import quotes_to_bar, collect_weekly_quotes
from weeklymart.operators.latest import max_row_per_key
from weeklymart.schemas import MEASURE_TYPES, Table
from weeklymart.sources.store import TableStore
from weeklymart.streaming.runner import start_batches

SYMBOL_BUCKETS = 8

LIVE_BARS = Table(
    "live_weekly_bars",
    {
        "symbol": "string",
        "week_start": "date",
        "week_date": "date",
        **MEASURE_TYPES,
        "quote_days": "bigint",
    },
)
_DAY_STATE = Table(
    "day",
    {
        "received_at": "timestamp_ntz",
        "quote_id": "bigint",
        "trade_date": "date",
        **MEASURE_TYPES,
    },
)
_LIVE_BARS_WITH_STATE = LIVE_BARS.extended(days=f"array<struct<{_DAY_STATE.ddl}>>")
LATEST_QUOTES = Table(
    "latest_quotes",
    {
        "symbol": "string",
        "trade_date": "date",
        "close_price": "double",
        "quote_id": "bigint",
        "previous_date": "date",
        "previous_close": "double",
        "price_change": "double",
    },
)
_LATEST_QUOTES_WITH_STATE = LATEST_QUOTES.extended(
    days="array<struct<trade_date: date, received_at: timestamp_ntz, quote_id: bigint, close_price: double>>"
)


def start_weekly_bars(
    quotes: DataFrame,
    store: TableStore,
    progress: str,
    every: str | None = None,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Start a stream that upserts weekly bars, recomputing them as late quotes and corrections arrive.

    Each bar stores its contributing quotes, so the table doubles as the stream's state. It is partitioned by week and
    symbol hash bucket, and a batch rewrites only the affected partitions. `buckets` is fixed for a given table.
    """
    suffix = f"-of-{buckets}"
    if any(not part.partition.endswith(suffix) for part in store.parts(LIVE_BARS)):
        raise ValueError(f"the stored bars are not filed in {buckets} buckets")

    def build_partition_key(week: Column) -> Column:
        return F.concat(
            week,
            F.lit("-"),
            F.pmod(F.xxhash64("symbol"), F.lit(buckets)),
            F.lit(suffix),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if store.is_published(batch_name):
            return
        affected_partitions = {
            key
            for (key,) in batch_df.select(build_partition_key(week_start("trade_date")))
            .distinct()
            .collect()
        }
        existing_parts = [
            part
            for part in store.parts(LIVE_BARS)
            if part.partition in affected_partitions
        ]
        stored_quotes_df = store.read(_LIVE_BARS_WITH_STATE, existing_parts).select(
            "symbol", F.inline("days")
        )
        bars_df = collect_weekly_quotes(
            stored_quotes_df.unionByName(batch_df)
        ).withColumns(quotes_to_bar(F.col("days")))
        partitioned_df = bars_df.withColumn(
            "folder", build_partition_key(F.col("week_start"))
        ).hint("rebalance", "folder")
        store.publish(
            store.write_partitions(
                _LIVE_BARS_WITH_STATE, partitioned_df, week=F.col("folder")
            ),
            existing_parts,
            batch_name,
        )

    return start_batches(
        quotes.filter(~any_null("symbol", "trade_date")), progress, process_batch, every
    )


def start_latest_quotes(
    quotes: DataFrame, store: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of each symbol's latest close and its change from the previous quoted day.

    The snapshot stores both days' full quotes and doubles as the stream's state: older days can never affect it.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not store.is_published(batch_name):
            existing_parts = store.parts(LATEST_QUOTES)
            stored_quotes_df = store.read(
                _LATEST_QUOTES_WITH_STATE, existing_parts
            ).select("symbol", F.inline("days"))
            store.publish(
                [
                    store.write(
                        _LATEST_QUOTES_WITH_STATE,
                        _get_last_two_days(stored_quotes_df.unionByName(batch_df)),
                    )
                ],
                existing_parts,
                batch_name,
            )

    valid_df = quotes.filter(
        ~any_null("symbol", "trade_date") & is_valid_price("close_price")
    )
    closes_df = valid_df.select(
        "symbol", "trade_date", "received_at", "quote_id", "close_price"
    )
    return start_batches(closes_df, progress, process_batch, every)


def _get_last_two_days(quotes: DataFrame) -> DataFrame:
    """Return one row per symbol with its last two quoted days and the price change between them.

    Quotes are first deduplicated by symbol and day, and Spark then shuffles only each task's two latest days.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    days = F.sort_array(
        F.collect_list(
            F.struct("trade_date", "received_at", "quote_id", "close_price")
        ),
        asc=False,
    )
    previous_quote = F.get("days", 1)
    return (
        max_row_per_key(
            quotes, ["symbol", "trade_date"], ["received_at", "quote_id", "close_price"]
        )
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
        .groupBy("symbol")
        .agg(days.alias("days"), days[0].alias("latest"))
        .select("symbol", "days", "latest.*")
        .withColumns(
            {
                "previous_date": previous_quote.trade_date,
                "previous_close": previous_quote.close_price,
            }
        )
        .withColumn("price_change", F.col("close_price") / F.col("previous_close") - 1)
    )
