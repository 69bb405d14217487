"""End-to-end pipeline: extract, arrival gate, transform, staging load and merges, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from weeklymart.plans.extract import extract_companies, extract_prices, new_delivery_id
from weeklymart.plans.increment import load_staged
from weeklymart.plans.staging import copy_stage
from weeklymart.plans.transform import claim_documents, convert_claimed_documents
from weeklymart.session import run_concurrently

logger = logging.getLogger(__name__)
Result = TypeVar("Result")


class LoadResult(NamedTuple):
    """The name of the merged `batch` and, in `waits_for`, the document kind still missing (or `both`), if any."""

    batch: str
    waits_for: str | None


def load_documents(spark: SparkSession, raw: str, stage: str, mart: str) -> LoadResult:
    """Load new raw documents into the mart if both prefixes contain at least one. Use `gated_load` to wait for them.

    Data that an interrupted run left in the stage or the staging tables is always loaded.
    """
    missing_kind = run_with_one_retry(
        "gate", lambda: claim_documents(spark, raw, stage, require_both_kinds=True)
    )
    if missing_kind:
        logger.warning("no new documents were taken; missing: %s", missing_kind)
    return LoadResult(finish_load(spark, raw, stage, mart), missing_kind)


def finish_load(spark: SparkSession, raw: str, stage: str, mart: str) -> str:
    """Transform, stage and merge the claimed documents into the mart, and return the name of the merged batch.

    Steps run synchronously, so no wait is needed between them. Each is retried once on failure.
    """
    run_with_one_retry(
        "transform", lambda: convert_claimed_documents(spark, raw, stage)
    )
    run_with_one_retry("staging load", lambda: copy_stage(spark, stage, staging=mart))
    return run_with_one_retry(
        "merge", lambda: load_staged(spark, staging=mart, mart=mart)
    )


def extract_delivery(
    quotes: DataFrame, profiles: DataFrame, universe: DataFrame, raw: str
) -> list[str]:
    """Land price and company documents for the symbols in `universe`, and return their prefixes."""
    delivery_id = new_delivery_id()
    return run_concurrently(
        quotes.sparkSession,
        lambda: run_with_one_retry(
            "price extract", lambda: extract_prices(quotes, universe, raw, delivery_id)
        ),
        lambda: run_with_one_retry(
            "company extract",
            lambda: extract_companies(profiles, universe, raw, delivery_id),
        ),
    )


def run_with_one_retry(name: str, step: Callable[[], Result]) -> Result:
    """Run an idempotent step, retrying once on failure."""
    try:
        return step()
    except Exception:
        logger.warning("%s failed; trying once more", name, exc_info=True)
        return step()
