"""Column-level building blocks: validity rules, bands, calendar parts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reporting date used when a caller does not pass one: purchases in the
# shipped data end before it, and recency and trailing windows count to it.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)


def as_of_literal(as_of: _dt.datetime | _dt.date | str | None = None) -> Column:
    """A zone-less timestamp literal for ``as_of`` (default: DEFAULT_AS_OF)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.to_timestamp_ntz(F.lit(as_of))
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def valid_line_condition() -> Column:
    """A transaction line counts when its three ids are present and both
    quantity and unit price are positive."""
    return (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
    )


def line_value() -> Column:
    """The line total used by every revenue figure: quantity x unit price."""
    return (F.col("quantity") * F.col("price")).cast("bigint")


def first_match(pairs: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """Ordered ``when`` chain: the first true condition gives the label."""
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if otherwise is None:
        return expr
    return expr.otherwise(F.lit(otherwise))


def age_group(age: Column) -> Column:
    """Age band; a null age falls through to '55+' and minors join '18-24'."""
    return first_match(
        [(age < 25, "18-24"), (age < 35, "25-34"), (age < 45, "35-44"), (age < 55, "45-54")],
        "55+",
    )


def price_range(price: Column) -> Column:
    """Catalogue price band in VND; a null price falls through to 'Luxury'."""
    return first_match(
        [(price < 100_000, "Budget"), (price < 500_000, "Mid-range"), (price < 1_000_000, "Premium")],
        "Luxury",
    )


def day_part(hour: Column) -> Column:
    """Part of day from the hour; a null hour falls through to 'Evening'."""
    return first_match([(hour < 6, "Night"), (hour < 12, "Morning"), (hour < 18, "Afternoon")], "Evening")


def normalized_category(c: Column) -> Column:
    """Category as matched across tables: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def null_if_not_finite(c: Column) -> Column:
    """NaN and +-infinity become null; other values pass unchanged."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def sort_keys_nulls_last(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last ordering over ``columns`` of ``df``."""
    return [F.col(c).asc_nulls_last() for c in columns]
