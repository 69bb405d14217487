"""Strict parsing of complete JSON documents with Spark's built-in parser."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_json_object(column: str, fields: str | None = None) -> Column:
    """Parse a JSON object into a struct of `fields`, or into a map of strings if no fields are given.

    Returns null unless the input is exactly one JSON object matching that schema.

    `from_json` stops after the first value and keeps partial results, so the input is wrapped in an array between two
    sentinels built from its own digest, which it cannot contain. Any leading or trailing content displaces a sentinel.
    """
    sql_type = f"struct<{fields}, seal: string>" if fields else "map<string, string>"

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        envelope = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            column,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        parsed = F.from_json(
            envelope, f"items array<{sql_type}>, damaged string", _STRICT_JSON_OPTIONS
        )

        def is_valid(record: Column) -> Column:
            first, last = (F.get(record["items"], index)["seal"] for index in (0, 2))
            return (
                record["damaged"].isNull()
                & (F.size(record["items"]) == 3)
                & (first == digest)
                & (last == digest)
            )

        return F.get(F.filter(F.array(parsed), is_valid), 0)["items"][1]

    objects = F.transform(F.array(F.md5(column)), parse_with_sentinels)
    return (
        F.transform(objects, lambda obj: obj.dropFields("seal")) if fields else objects
    )[0]


def get_last_values(map_column: str, keys: Iterable[str]) -> list[Column]:
    """Return the value of each key in a parsed object, using the last occurrence of a duplicate key."""
    names = F.reverse(F.map_keys(map_column))
    values = F.reverse(F.map_values(map_column))
    return [F.get(values, F.array_position(names, key).cast("int") - 1) for key in keys]


def deduplicate_keys(map_column: Column) -> Column:
    """Convert a parsed object to an array of (key, value) entries, keeping the last value for each key."""
    keys = F.map_keys(map_column)
    entries = F.map_entries(map_column)
    sorted_keys = F.sort_array(
        F.transform(
            keys, lambda key, index: F.struct(key.alias("key"), index.alias("place"))
        )
    )
    next_keys = F.slice(sorted_keys, 2, F.size(keys))
    last_indices = F.zip_with(
        sorted_keys,
        next_keys,
        lambda cur, nxt: F.when(~cur.key.eqNullSafe(nxt.key), cur.place),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    last_entries = F.transform(
        F.array_compact(last_indices), lambda index: F.get(entries, index)
    )
    return F.when(has_duplicates, last_entries).otherwise(entries)
