"""Lookups and catalogue search, answered for every key in one job.

A lookup takes a DataFrame of keys instead of one id per call; the keys are
reduced to distinct values (a partial aggregate, so a key repeated in a
third of all lines costs one row per partition) before the semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.ranking import top_k
from martlens.operators.sql_fragments import CLEAN_CUSTOMERS, CLEAN_PRODUCTS


def _keys(keys: DataFrame, column: str) -> DataFrame:
    return keys.select(column).where(F.col(column).isNotNull()).distinct()


def customer_profiles(customers_clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Cleaned customer rows whose id equals one of ``keys.customer_id``."""
    return customers_clean.join(_keys(keys, "customer_id"), "customer_id", "left_semi")


def product_details(products_clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Cleaned product rows whose id equals one of ``keys.product_id``."""
    return products_clean.join(_keys(keys, "product_id"), "product_id", "left_semi")


def search_products(
    products_clean: DataFrame,
    pattern: str | None = None,
    category: str | None = None,
    price_min: int | None = None,
    price_max: int | None = None,
    limit: int = 20,
) -> DataFrame:
    """Products whose name, description or brand match ``pattern`` (a regular
    expression, unanchored, case-insensitive including Vietnamese letters),
    in ``category``, with price within the inclusive bounds; every filter is
    optional.  The first ``limit`` matches by product_id, ranked."""
    cond = F.lit(True)
    if pattern is not None:
        rx = "(?iu)" + pattern
        matched = [F.coalesce(F.col(c).rlike(rx), F.lit(False)) for c in ("product_name", "description", "brand")]
        cond = matched[0] | matched[1] | matched[2]
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    if price_min is not None:
        cond = cond & (F.col("price") >= F.lit(price_min))
    if price_max is not None:
        cond = cond & (F.col("price") <= F.lit(price_max))
    hits = products_clean.where(cond)
    return top_k(hits, [F.asc("product_id")], limit).select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "category", "brand", "price"
    )


def distinct_categories(products_clean: DataFrame) -> DataFrame:
    """Distinct non-null cleaned categories."""
    return products_clean.select("category").where(F.col("category").isNotNull()).distinct().orderBy("category")


# Reference SQL (DuckDB) for the lookups, used by the tests.
CUSTOMER_PROFILES_SQL = f"""WITH {CLEAN_CUSTOMERS}
SELECT * FROM clean_customers WHERE customer_id IN (SELECT customer_id FROM transactions)"""

PRODUCT_DETAILS_SQL = f"""WITH {CLEAN_PRODUCTS}
SELECT * FROM clean_products WHERE product_id IN (SELECT product_id FROM transactions)"""

SEARCH_PRODUCTS_SQL = f"""WITH {CLEAN_PRODUCTS},
h AS (SELECT * FROM clean_products WHERE
      (coalesce(regexp_matches(product_name, 'pro|max', 'i'), false)
       OR coalesce(regexp_matches(description, 'pro|max', 'i'), false)
       OR coalesce(regexp_matches(brand, 'pro|max', 'i'), false))
      AND category = 'electronics' AND price BETWEEN 1000000 AND 20000000)
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INT) AS rank, product_id, product_name, category, brand, price
FROM h ORDER BY product_id LIMIT 20"""

DISTINCT_CATEGORIES_SQL = f"""WITH {CLEAN_PRODUCTS}
SELECT DISTINCT category FROM clean_products WHERE category IS NOT NULL"""
