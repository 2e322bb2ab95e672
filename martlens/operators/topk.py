"""Top-k lists and per-customer purchase history.

Global lists plan as TakeOrderedAndProject (each partition keeps its own
top k, one task merges k x partitions rows).  Enrichment with catalogue
columns happens after the limit, so only k rows meet the catalogue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.ranking import top_k, top_k_per_group
from martlens.operators.reports import trailing_window
from martlens.operators.sql_fragments import CLEAN_PRODUCTS, VALID_LINES


def top_categories(lines: DataFrame, k: int = 5) -> DataFrame:
    """Categories with the most all-time revenue."""
    per = lines.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("line_value").alias("revenue"))
    return top_k(per, [F.desc("revenue"), F.asc("category")], k).select("rank", "category", "revenue")


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the highest spend, with their line counts."""
    per = lines.groupBy("customer_id").agg(
        F.sum("line_value").alias("total_spent"), F.count(F.lit(1)).alias("lines")
    )
    return top_k(per, [F.desc("total_spent"), F.asc("customer_id")], k).select(
        "rank", "customer_id", "total_spent", "lines"
    )


def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    """Three top-k lists of ``product_performance``: revenue, units, buyers."""
    out = None
    for metric, column in (("revenue", "revenue"), ("quantity", "quantity"), ("buyers", "buyers")):
        part = top_k(performance, [F.desc(column), F.asc("product_id")], k).select(
            F.lit(metric).alias("metric"),
            "rank",
            "product_id",
            F.col(column).cast("bigint").alias("value"),
            "product_name",
        )
        out = part if out is None else out.unionByName(part)
    return out


def popular_products(products_clean: DataFrame, lines: DataFrame, k: int = 20) -> DataFrame:
    """Products bought by the most distinct customers, with names."""
    per = lines.groupBy("product_id").agg(F.countDistinct("customer_id").alias("buyers"))
    top = top_k(per, [F.desc("buyers"), F.asc("product_id")], k)
    return top.join(products_clean.select("product_id", "product_name"), "product_id", "left").select(
        "rank", "product_id", "buyers", "product_name"
    )


def trending_products(
    products_clean: DataFrame, lines: DataFrame, days: int = 7, k: int = 20, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Most units sold in [as_of - days, as_of], with revenue, buyers and
    catalogue columns; products missing from the catalogue stay."""
    per = (
        trailing_window(lines, days, as_of)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("total_sales"),
            F.sum("line_value").alias("revenue"),
            F.countDistinct("customer_id").alias("customer_count"),
        )
    )
    top = top_k(per, [F.desc("total_sales"), F.asc("product_id")], k)
    return top.join(
        products_clean.select("product_id", "product_name", "category", "price"), "product_id", "left"
    ).select("rank", "product_id", "total_sales", "revenue", "customer_count", "product_name", "category", "price")


def dashboard_top_categories(
    lines: DataFrame, days: int = 30, k: int = 5, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Categories with the most units in the trailing window, with revenue."""
    per = (
        trailing_window(lines, days, as_of)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("quantity").alias("units"), F.sum("line_value").alias("revenue"))
    )
    return top_k(per, [F.desc("units"), F.asc("category")], k).select("rank", "category", "units", "revenue")


def history_order() -> list:
    """Newest first (null timestamps last), then the stored columns."""
    return [F.col("timestamp").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("transaction_id", "product_id", "category", "quantity", "price", "ingested_at")
    ]


def customer_history(lines: DataFrame, limit: int = 50, customers: DataFrame | None = None) -> DataFrame:
    """Each customer's most recent valid lines, newest first; with
    ``customers`` only theirs.

    The ranking filter becomes a partial WindowGroupLimit before the shuffle,
    so a customer with a large share of all lines sends at most ``limit``
    rows per map partition."""
    if customers is not None:
        lines = lines.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    ranked = top_k_per_group(lines, ["customer_id"], history_order(), limit)
    return ranked.select(
        "customer_id", "rank", "transaction_id", "product_id", "category", "quantity", "price", "timestamp", "ingested_at"
    )


# Reference SQL (DuckDB) for the top-k lists, used by the tests.
TOP_CATEGORIES_SQL = f"""WITH {VALID_LINES}
SELECT CAST(row_number() OVER (ORDER BY sum(line_value) DESC, category) AS INT) AS rank, category,
       sum(line_value) AS revenue
FROM valid WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 5"""

TOP_CUSTOMERS_SQL = f"""WITH {VALID_LINES}
SELECT CAST(row_number() OVER (ORDER BY sum(line_value) DESC, customer_id) AS INT) AS rank, customer_id,
       sum(line_value) AS total_spent, count(*) AS lines
FROM valid GROUP BY customer_id ORDER BY rank LIMIT 10"""

POPULAR_PRODUCTS_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
b AS (SELECT product_id, count(DISTINCT customer_id) AS buyers FROM valid GROUP BY product_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY buyers DESC, product_id) AS INT) AS rank, * FROM b
      ORDER BY rank LIMIT 20)
SELECT rank, t.product_id, buyers, p.product_name FROM t LEFT JOIN clean_products p USING (product_id)"""

TRENDING_PRODUCTS_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
w AS (SELECT * FROM valid WHERE timestamp BETWEEN TIMESTAMP '2026-07-01' - INTERVAL 7 DAY AND TIMESTAMP '2026-07-01'),
a AS (SELECT product_id, sum(quantity) AS total_sales, sum(line_value) AS revenue,
             count(DISTINCT customer_id) AS customer_count FROM w GROUP BY product_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INT) AS rank, * FROM a
      ORDER BY rank LIMIT 20)
SELECT rank, t.product_id, total_sales, revenue, customer_count, p.product_name, p.category, p.price
FROM t LEFT JOIN clean_products p USING (product_id)"""

DASHBOARD_TOP_CATEGORIES_SQL = f"""WITH {VALID_LINES},
w AS (SELECT * FROM valid WHERE category IS NOT NULL AND
      timestamp BETWEEN TIMESTAMP '2026-07-01' - INTERVAL 30 DAY AND TIMESTAMP '2026-07-01')
SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, category) AS INT) AS rank, category,
       sum(quantity) AS units, sum(line_value) AS revenue
FROM w GROUP BY category ORDER BY rank LIMIT 5"""

CUSTOMER_HISTORY_SQL = f"""WITH {VALID_LINES},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC NULLS LAST,
        transaction_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST,
        quantity ASC NULLS LAST, price ASC NULLS LAST, ingested_at ASC NULLS LAST) AS INT) AS rank FROM valid)
SELECT customer_id, rank, transaction_id, product_id, category, quantity, price, timestamp, ingested_at
FROM r WHERE rank <= 50"""
