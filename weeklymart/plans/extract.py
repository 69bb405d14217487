"""Extract job: land one price document and one company document for each symbol in the universe."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.feeds import COMPANIES, DOCUMENT_SUFFIX, PRICES, Feed
from weeklymart.operators.bars import roll_up_weeks
from weeklymart.operators.documents import (
    assemble_company_documents,
    assemble_price_documents,
)
from weeklymart.operators.joins import semi_join
from weeklymart.operators.latest import newest_profiles
from weeklymart.sources.objects import write_objects


def extract_prices(
    quotes: DataFrame, universe: DataFrame, raw: str, delivery_id: str | None = None
) -> str:
    """Land a weekly series, rolled up from daily quotes, for each symbol in `universe`. Return the delivery prefix."""
    bars = roll_up_weeks(semi_join(quotes, universe, ["symbol"]))
    return _land_documents(
        assemble_price_documents(bars), PRICES, raw, delivery_id or new_delivery_id()
    )


def extract_companies(
    profiles: DataFrame, universe: DataFrame, raw: str, delivery_id: str | None = None
) -> str:
    """Land the latest profile for each symbol in `universe`. Return the delivery prefix."""
    latest_profiles = newest_profiles(semi_join(profiles, universe, ["symbol"]))
    return _land_documents(
        assemble_company_documents(latest_profiles),
        COMPANIES,
        raw,
        delivery_id or new_delivery_id(),
    )


def new_delivery_id() -> str:
    """Generate a timestamp folder name for one extract. Rerunning with the same id writes the same objects again."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%fZ")


def _land_documents(
    documents: DataFrame, feed: Feed, raw: str, delivery_id: str
) -> str:
    # A hash is a safe file name for any symbol, and its prefix shards the files across folders.
    prefix = f"{feed.raw_prefix}{delivery_id}/"
    digest = F.sha2("symbol", 256)
    object_key = F.concat(
        F.lit(prefix), digest.substr(1, 3), F.lit("/"), digest, F.lit(DOCUMENT_SUFFIX)
    )
    write_objects(documents.withColumn("object_key", object_key), raw)
    return prefix
