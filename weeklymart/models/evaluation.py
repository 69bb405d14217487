"""Storage of model predictions together with their evaluation report."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from weeklymart.schemas import Table
from weeklymart.sources.store import TableStore

logger = logging.getLogger(__name__)


def store_with_report(
    store: TableStore,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the `name` and `<name>_report` tables, log the single-row report, and return the stored predictions."""
    stored_predictions = store.replace(
        Table(name, dict(predictions.dtypes)), predictions
    )
    report = evaluate(stored_predictions)
    report = store.replace(Table(f"{name}_report", dict(report.dtypes)), report)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s in %s: %s", name, store.location, report.first().asDict())
    return stored_predictions
