"""Cleaning of the raw customer, product and transaction tables.

Duplicate ids keep one survivor chosen deterministically: the row that sorts
first by the other stored columns in table order, ascending with nulls last
(strings compare by code point).  Cleaning never reads the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import (
    age_group,
    day_part,
    line_value,
    normalized_category,
    price_range,
    valid_line_condition,
)
from martlens.functions.ranking import first_per_key
from martlens.operators.sql_fragments import CLEAN_CUSTOMERS, CLEAN_PRODUCTS, VALID_LINES


def _survivor_order(df: DataFrame, key: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in df.columns if c != key]


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``; survivor first by the other columns."""
    return first_per_key(df, key, _survivor_order(df, key))


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id with trimmed lower-case e-mail, digit-only
    phone and an age band; other columns stay as stored."""
    deduped = dedup_by_key(customers, "customer_id")
    return deduped.select(
        *[
            F.lower(F.trim(F.col("email"))).alias("email")
            if c == "email"
            else F.regexp_replace(F.col("phone"), "[^0-9]", "").alias("phone")
            if c == "phone"
            else F.col(c)
            for c in customers.columns
        ],
        age_group(F.col("age")).alias("age_group"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product id: trimmed name and brand (null brand is
    'Unknown'), trimmed lower-case category and a price band."""
    deduped = dedup_by_key(products, "product_id")
    replaced = {
        "product_name": F.trim(F.col("product_name")),
        "brand": F.coalesce(F.trim(F.col("brand")), F.lit("Unknown")),
        "category": normalized_category(F.col("category")),
    }
    return deduped.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in products.columns],
        price_range(F.col("price")).alias("price_range"),
    )


def valid_lines(transactions: DataFrame) -> DataFrame:
    """Transaction lines that count for every sales figure, with
    ``line_value`` = quantity x price.  Repeated rows all count."""
    return transactions.where(valid_line_condition()).withColumn("line_value", line_value())


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Valid lines with ``total_amount`` recomputed as quantity x price and
    calendar columns added (day_of_week: 1 = Sunday)."""
    ts = F.col("timestamp")
    kept = transactions.where(valid_line_condition())
    return kept.select(
        *[line_value().alias(c) if c == "total_amount" else F.col(c) for c in transactions.columns],
        F.to_date(ts).alias("transaction_date"),
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("day_of_week"),
        F.month(ts).alias("month"),
        day_part(F.hour(ts)).alias("day_part"),
    )


def transaction_rejects(transactions: DataFrame) -> DataFrame:
    """Rows that cleaning drops, unchanged, with the first rule each breaks.

    Together with ``clean_transactions`` they are exactly the stored rows.
    """
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing_transaction_id")
        .when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("product_id").isNull(), "missing_product_id")
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "bad_quantity")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "bad_price")
    )
    return (
        transactions.where(~F.coalesce(valid_line_condition(), F.lit(False)))
        .withColumn("reason", reason)
    )


def calendar_features(transactions: DataFrame) -> DataFrame:
    """Date, hour and full English weekday and month names per valid line."""
    ts = F.col("timestamp")
    return transactions.where(valid_line_condition()).select(
        "transaction_id",
        "customer_id",
        "product_id",
        "timestamp",
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour"),
        F.date_format(ts, "EEEE").alias("weekday"),
        F.date_format(ts, "MMMM").alias("month_name"),
    )


# Vietnamese letters folded to ASCII in e-mail handles, grouped by the
# ASCII letter they become (precomposed forms only; others stay as they are).
HANDLE_FOLD_FROM = "ăâáàãạ" "êéèẽẹ" "ôơóòõọ" "ưúùũụ" "íìĩị" "ýỳỹỵ" "đ"
HANDLE_FOLD_TO = "aaaaaa" "eeeee" "oooooo" "uuuuu" "iiii" "yyyy" "d"


def name_handles(customers_clean: DataFrame) -> DataFrame:
    """E-mail handle per customer: the last word of the lower-cased name
    followed by the initials of the other words, common Vietnamese letters
    folded to ASCII.  A null or blank name gives a null handle."""
    stripped = F.regexp_replace(F.lower(F.col("name")), r"(?U)^\s+|\s+$", "")
    words = F.split(stripped, r"(?U)\s+")
    n = F.size(words)
    initials = F.array_join(
        F.transform(F.slice(words, 1, F.greatest(n - 1, F.lit(1))), lambda w: F.substring(w, 1, 1)), ""
    )
    handle = F.when(n >= 2, F.concat(F.element_at(words, -1), initials)).otherwise(F.element_at(words, 1))
    return customers_clean.select(
        "customer_id",
        F.when(
            F.col("name").isNull() | (stripped == ""), F.lit(None).cast("string")
        ).otherwise(F.translate(handle, HANDLE_FOLD_FROM, HANDLE_FOLD_TO)).alias("handle"),
    )


# Reference SQL (DuckDB) for the cleaning operators, used by the tests.

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS} SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS} SELECT * FROM clean_products"
CLEAN_TRANSACTIONS_SQL = f"""WITH {VALID_LINES}
SELECT transaction_id, customer_id, product_id, category, quantity, price,
       line_value AS total_amount, timestamp, payment_method, shipping_cost, discount_amount,
       ingested_at, CAST(timestamp AS DATE) AS transaction_date, CAST(hour(timestamp) AS INT) AS hour,
       CAST(dayofweek(timestamp) + 1 AS INT) AS day_of_week, CAST(month(timestamp) AS INT) AS month,
       CASE WHEN hour(timestamp) < 6 THEN 'Night' WHEN hour(timestamp) < 12 THEN 'Morning'
            WHEN hour(timestamp) < 18 THEN 'Afternoon' ELSE 'Evening' END AS day_part
FROM valid"""
TRANSACTION_REJECTS_SQL = """SELECT *,
  CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
       WHEN customer_id IS NULL THEN 'missing_customer_id'
       WHEN product_id IS NULL THEN 'missing_product_id'
       WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity'
       ELSE 'bad_price' END AS reason
FROM transactions
WHERE NOT coalesce(transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                   AND quantity > 0 AND price > 0, false)"""
CALENDAR_FEATURES_SQL = f"""WITH {VALID_LINES}
SELECT transaction_id, customer_id, product_id, timestamp, CAST(timestamp AS DATE) AS date,
       CAST(hour(timestamp) AS INT) AS hour, dayname(timestamp) AS weekday,
       monthname(timestamp) AS month_name
FROM valid"""
