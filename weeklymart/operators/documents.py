"""Serialize rows to the provider's JSON documents, and parse documents into typed rows or rejection reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.feeds import (
    COMPANIES,
    DOCUMENT_SUFFIX,
    FEEDS,
    META_KEY,
    METRIC_KEYS,
    PRICES,
    PROFILE_KEYS,
    SERIES_KEY,
    SYMBOL_KEY,
    Feed,
)
from weeklymart.functions.conditions import first_matching_label
from weeklymart.functions.json_text import (
    deduplicate_keys,
    parse_json_object,
    get_last_values,
)
from weeklymart.functions.parsing import decimal_number, iso_date, truncated_number
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.records import is_too_long
from weeklymart.schemas import PRICE_MEASURES, PROFILE_COLUMNS

_METRICS_SCHEMA = (
    f"struct<{', '.join(f'`{key}`: string' for key in METRIC_KEYS.values())}>"
)


def is_document(feed: Feed) -> Column:
    """Return whether `object_key` has the feed's prefix and the document suffix (case-sensitive)."""
    key = F.col("object_key")
    return key.startswith(feed.raw_prefix) & key.endswith(DOCUMENT_SUFFIX)


def kind_of_document() -> Column:
    """Return the feed kind for the document at `object_key`, or null if no feed matches."""
    return first_matching_label({feed.kind: is_document(feed) for feed in FEEDS})


def assemble_price_documents(bars: DataFrame) -> DataFrame:
    """Build one weekly-series document (`symbol`, `body`) per symbol, with at most one entry per calendar week."""
    entry = F.struct(F.col("week_date").cast("string"), _to_json_struct(METRIC_KEYS))
    series = F.map_from_entries(F.sort_array(F.collect_list(entry), asc=False))
    document = F.struct(
        F.struct(F.col("symbol").alias(SYMBOL_KEY)).alias(META_KEY),
        series.alias(SERIES_KEY),
    )
    return bars.groupBy("symbol").agg(
        F.to_json(document, {"ignoreNullFields": "true"}).alias("body")
    )


def assemble_company_documents(profiles: DataFrame) -> DataFrame:
    """Build one overview document (`symbol`, `body`) per profile, with all ten fields as strings or JSON null."""
    return profiles.select(
        "symbol",
        F.to_json(_to_json_struct(PROFILE_KEYS), {"ignoreNullFields": "false"}).alias(
            "body"
        ),
    )


def parse_price_documents(objects: DataFrame) -> DataFrame:
    """Add each object's `symbol`, its deduplicated series `entries`, and a rejection `reason` if it is invalid."""
    document = F.coalesce(
        parse_json_object("body", _series_schema(_METRICS_SCHEMA)),
        _parse_series_fallback("body"),
    )
    symbol = F.col("document")[META_KEY][SYMBOL_KEY]
    series = F.col("document")[SERIES_KEY]
    reason = _rejection_reason(
        missing_keys=symbol.isNull() | series.isNull(), empty_series=F.size(series) == 0
    )
    parsed_cols = {
        "reason": reason,
        "symbol": symbol,
        "entries": deduplicate_keys(series),
    }
    return (
        evaluate_once(objects, "document", document)
        .withColumns(parsed_cols)
        .drop("document")
    )


def parse_company_documents(objects: DataFrame) -> DataFrame:
    """Add each object's ten typed profile columns, and a rejection `reason` if it is invalid."""
    required_keys = list(PROFILE_KEYS.values())
    missing_keys = F.array_except(F.lit(required_keys), F.map_keys("document"))
    reason = _rejection_reason(
        missing_keys=F.isnull("symbol") | (F.size(missing_keys) > 0),
        too_long=is_too_long(COMPANIES),
    )
    return (
        evaluate_once(objects, "document", parse_json_object("body"))
        .withColumns(
            dict(
                zip(
                    PROFILE_KEYS,
                    get_last_values("document", required_keys),
                    strict=True,
                )
            )
        )
        .withColumns(
            {"reason": reason, "market_cap": truncated_number(F.col("market_cap"))}
        )
        .drop("document")
    )


def parse_documents(objects: DataFrame, feed: Feed) -> DataFrame:
    """Filter the objects to the feed's documents and parse them."""
    parse = parse_price_documents if feed is PRICES else parse_company_documents
    return parse(objects.filter(is_document(feed)))


def extract_entry_texts(entry: Column) -> dict[str, Column]:
    """Extract the raw date and measure strings from a weekly-series entry."""
    metrics = entry["value"]
    return {"week_date": entry["key"]} | {
        column: metrics[key] for column, key in METRIC_KEYS.items()
    }


def parse_entry_values(raw_values: dict[str, Column]) -> dict[str, Column]:
    """Parse an entry's raw strings into typed values. Missing, malformed or overflowing values become null."""
    return {
        "week_date": iso_date(raw_values["week_date"]),
        **{
            price_col: decimal_number(raw_values[price_col], padded=True)
            for price_col in PRICE_MEASURES
        },
        "stock_volume": truncated_number(raw_values["stock_volume"]),
    }


def flatten_documents(objects: DataFrame, feed: Feed) -> DataFrame:
    """Flatten the feed's documents into typed records with `kind`, `object_key` and `run_no`.

    An invalid document produces a single row instead. Only those rows have a non-null `reason` and retain their `body`.
    """
    parsed = parse_documents(objects, feed)
    is_valid = F.isnull("reason")
    rejected_body = F.when(~is_valid, F.col("body")).alias("body")
    metadata_cols = [
        F.lit(feed.kind).alias("kind"),
        "object_key",
        "run_no",
        "reason",
        rejected_body,
    ]
    if feed is COMPANIES:
        return parsed.select(*metadata_cols, *PROFILE_COLUMNS)
    return (
        parsed.select(*metadata_cols, "symbol", "entries")
        .withColumn("entry", F.explode_outer(F.when(is_valid, F.col("entries"))))
        .withColumns(parse_entry_values(extract_entry_texts(F.col("entry"))))
        .drop("entries", "entry")
    )


def _to_json_struct(json_keys: dict[str, str]) -> Column:
    return F.struct(
        *(F.col(column).cast("string").alias(key) for column, key in json_keys.items())
    )


def _rejection_reason(**feed_rules: Column) -> Column:
    return first_matching_label(
        {
            "empty_file": ~F.col("body").rlike(r"\S"),
            "malformed": F.isnull("document"),
            **feed_rules,
        }
    )


def _series_schema(entry_type: str) -> str:
    return f"`{META_KEY}`: struct<`{SYMBOL_KEY}`: string>, `{SERIES_KEY}`: map<string, {entry_type}>"


def _parse_series_fallback(body_col: str) -> Column:
    """Parse a valid JSON object in which a value, such as a weekly entry, is not the expected object (slow path)."""
    raw_doc = F.from_json(body_col, f"struct<{_series_schema('string')}>")
    series = F.transform_values(
        raw_doc[SERIES_KEY],
        lambda _, entry_json: F.from_json(entry_json, _METRICS_SCHEMA),
    )
    return F.when(
        parse_json_object(body_col).isNotNull(),
        F.struct(raw_doc[META_KEY].alias(META_KEY), series.alias(SERIES_KEY)),
    )
