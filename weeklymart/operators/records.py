"""Parse CSV text into typed records and validate each record independently."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.feeds import Feed
from weeklymart.functions import csv_text
from weeklymart.functions.conditions import any_null, any_of, first_matching_label
from weeklymart.functions.parsing import decimal_number, midnight, whole_number
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.running import running_maxima, running_sums

_PARSERS_BY_TYPE = {
    "timestamp_ntz": midnight,
    "double": decimal_number,
    "bigint": whole_number,
}


def is_too_long(feed: Feed) -> Column:
    """Check whether any column exceeds the feed's maximum length for it, in characters."""
    return any_of(
        F.length(column) > limit for column, limit in feed.max_lengths.items()
    )


def parse_stage_files(
    files: DataFrame, feed: Feed, require_keys: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Parse each file's `body` into one row per `record`, with the file's other columns, typed fields and a `reason`.

    Fields map by position. The rejection reason is null for a valid record, else `field_count`, `unreadable_value`,
    `too_long` or, with `require_keys`, `null_key`. With `keep_empty`, a file without records yields one null record.
    """
    raw_cols, typed_cols, reject_reason = _record_columns(feed, require_keys)
    records = _split_records(files, feed, keep_empty)
    parsed = records.withColumns(raw_cols).withColumns(typed_cols)
    return parsed.select(
        *records.drop("fields").columns, *typed_cols, reject_reason.alias("reason")
    )


def parse_trusted_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse files written by this library without validation. Times of day, NaN and infinities are accepted."""
    raw_cols, _, _ = _record_columns(feed, False)
    field_specs = zip(feed.record_types.items(), raw_cols.values(), strict=True)
    typed_cols = {
        column: raw_col.cast(sql_type) for (column, sql_type), raw_col in field_specs
    }
    return _split_records(files, feed).withColumns(typed_cols).drop("record", "fields")


def join_record_lines(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from files read line by line, handling line breaks inside quoted fields.

    `lines` has `object_key`, the text as `value`, and a `place` that orders a file's lines. The result has `object_key`
    and a `value` for each record after the header line. No task needs a whole file: each line preserves, toggles or
    resets the quote state, so running aggregates can determine whether it ends inside quotes.
    """
    file_key, order_by = ["object_key"], ["place"]
    opens_quote, stays_open = (
        csv_text.has_unclosed_quote(F.concat(F.lit(prefix), "value")).cast("int")
        for prefix in ("", '"')
    )
    transitions = lines.select(
        *file_key, *order_by, opens_quote.alias("opens"), stays_open.alias("stays_open")
    )
    toggles_quote = (F.col("opens") > F.col("stays_open")).cast("int")
    with_counts = running_sums(
        transitions, {"number": F.lit(1), "flips": toggles_quote}, order_by, file_key
    )

    reset_state = F.when(F.col("number") == 1, 0).when(
        F.col("opens") == F.col("stays_open"), F.col("opens")
    )
    reset_point = F.when(
        reset_state.isNotNull(),
        F.struct("number", (reset_state + F.col("flips")).alias("parity")),
    )
    with_last_reset = running_maxima(
        with_counts, {"anchor": reset_point}, order_by, file_key
    )
    is_record_end = 1 - (F.col("anchor.parity") + F.col("flips")) % 2
    with_record_counts = running_sums(
        with_last_reset, {"ended": is_record_end}, order_by, file_key
    ).filter(F.col("number") > 1)

    record_lines = with_record_counts.select(
        *file_key, *order_by, (F.col("ended") - is_record_end).alias("record")
    ).join(lines, [*file_key, *order_by])
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "value")))["value"], "\n"
    )
    return (
        record_lines.groupBy(*file_key, "record")
        .agg(record_text.alias("value"))
        .drop("record")
    )


def _split_records(files: DataFrame, feed: Feed, keep_empty: bool = False) -> DataFrame:
    explode = F.explode_outer if keep_empty else F.explode
    records = files.withColumn(
        "record", explode(csv_text.split_records("body", feed.multi_line_records))
    ).drop("body")
    return evaluate_once(records, "fields", csv_text.fields("record"))


@cache
def _record_columns(
    feed: Feed, require_keys: bool
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Build the raw field, typed field and rejection reason expressions. Cached for reuse across micro-batches."""
    raw_cols, typed_cols, parse_failures = {}, {}, []
    for index, (column, sql_type) in enumerate(feed.record_types.items()):
        raw_cols[f"{column}_text"] = csv_text.null_if_marker(F.get("fields", index))
        typed_cols[column] = raw_col = F.col(f"{column}_text")
        if sql_type in _PARSERS_BY_TYPE:
            typed_cols[column] = _PARSERS_BY_TYPE[sql_type](raw_col)
            parse_failures.append(F.isnull(column) & raw_col.isNotNull())
    rules = {
        "field_count": F.array_size("fields") != len(feed.record_types),
        "unreadable_value": any_of(parse_failures),
        "too_long": is_too_long(feed),
    }
    if require_keys:
        rules["null_key"] = any_null(*feed.natural_key)
    return raw_cols, typed_cols, first_matching_label(rules)
