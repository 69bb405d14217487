"""Numeric expressions for prices, volumes and small numeric arrays."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null, any_of, first_matching_label
from weeklymart.schemas import MEASURES, PRICE_MEASURES


def is_valid_price(column: str) -> Column:
    """Check that a price is positive and finite. Spark orders NaN above infinity, so NaN also fails the check."""
    price = F.col(column)
    return (price > 0) & (price < inf)


def first_violated_bar_rule() -> Column:
    """Return the first validation rule that the row's OHLCV measures violate, or null for a valid bar."""
    low = F.col("low_price")
    high = F.col("high_price")
    return first_matching_label(
        {
            "missing_measure": any_null(*MEASURES),
            "bad_price": any_of(~is_valid_price(price) for price in PRICE_MEASURES),
            "negative_volume": F.col("stock_volume") < 0,
            "high_below_low": high < low,
            "outside_range": any_of(
                ~F.col(price).between(low, high)
                for price in ("open_price", "close_price")
            ),
        }
    )


def middle_pair(sorted_values: Column | str) -> tuple[Column, Column]:
    """Return the two middle elements of a sorted array. They are equal if its size is odd and null if it is empty."""
    size = F.size(sorted_values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)), F.get(
        sorted_values, F.shiftright(size, 1)
    )


def array_median(values: Column | str) -> Column:
    """Return the exact median of an array of non-null doubles, or null if it is empty."""
    lower, upper = middle_pair(F.sort_array(values))
    return lower / 2 + upper / 2


def correlation(left: str, right: str) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )


def has_multiple_values(column: str) -> Column:
    """Aggregate function: check for more than one distinct value, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)
