"""Customer and product feature tables and the segments built on them.

Every feature table aggregates the transaction lines first and joins the
(much smaller) aggregate to the dimension afterwards, so the large side is
shuffled once, already reduced by partial aggregation, and a customer or
product holding a large share of all lines never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import as_of_literal, first_match
from martlens.operators.sql_fragments import CLEAN_CUSTOMERS, CLEAN_PRODUCTS, VALID_LINES


def customer_features(
    customers_clean: DataFrame, lines: DataFrame, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Purchase features for every cleaned customer (0 / null for customers
    without valid lines).  Recency and lifetime are calendar-day differences;
    recency counts to the date of ``as_of``."""
    ts = F.col("timestamp")
    agg = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("line_value").alias("total_spent"),
        F.countDistinct("product_id").alias("unique_products"),
        F.countDistinct("category").alias("unique_categories"),
        F.min(F.to_date(ts)).alias("first_purchase_date"),
        F.max(F.to_date(ts)).alias("last_purchase_date"),
    )
    joined = customers_clean.select("customer_id").join(agg, "customer_id", "left")
    n = F.coalesce(F.col("total_transactions"), F.lit(0).cast("bigint"))
    spent = F.coalesce(F.col("total_spent"), F.lit(0).cast("bigint"))
    return joined.select(
        "customer_id",
        n.alias("total_transactions"),
        spent.alias("total_spent"),
        F.when(n > 0, spent / n).otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("unique_products"), F.lit(0).cast("bigint")).alias("unique_products"),
        F.coalesce(F.col("unique_categories"), F.lit(0).cast("bigint")).alias("unique_categories"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff(F.to_date(as_of_literal(as_of)), F.col("last_purchase_date")).alias("recency_days"),
        F.datediff(F.col("last_purchase_date"), F.col("first_purchase_date")).alias("customer_lifetime_days"),
    )


def rule_segment(r, n, m):
    """Rule-based customer segment; the first matching rule wins and a null
    recency fails every comparison."""
    return first_match(
        [
            ((r <= 30) & (n >= 5) & (m >= 1_000_000), "Champions"),
            ((r <= 60) & (n >= 3), "Loyal Customers"),
            ((r <= 90) & (m >= 500_000), "Potential Loyalists"),
            (r <= 180, "New Customers"),
            ((r > 180) & (n >= 3), "At Risk"),
            (r > 365, "Hibernating"),
        ],
        "Lost Customers",
    )


def customer_rule_segments(features: DataFrame) -> DataFrame:
    """``customer_segment`` for every row of ``customer_features``."""
    r, n, m = F.col("recency_days"), F.col("total_transactions"), F.col("total_spent")
    return features.select(
        "customer_id",
        "recency_days",
        "total_transactions",
        "total_spent",
        F.coalesce(rule_segment(r, n, m), F.lit("Lost Customers")).alias("customer_segment"),
    )


def _buyer_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.countDistinct("customer_id").alias("_all_buyers"))


def product_features(products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales features for every cleaned product, 0 when unsold;
    ``customer_penetration`` is a fraction of all buyers."""
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("line_value").alias("total_revenue"),
        F.avg("line_value").alias("avg_sale_amount"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.max(F.to_date("timestamp")).alias("last_sale_date"),
    )
    joined = (
        products_clean.select("product_id")
        .join(agg, "product_id", "left")
        .crossJoin(F.broadcast(_buyer_count(lines)))
    )
    zero = F.lit(0).cast("bigint")
    sales = F.coalesce(F.col("total_sales"), zero)
    buyers = F.coalesce(F.col("unique_customers"), zero)
    return joined.select(
        "product_id",
        sales.alias("total_sales"),
        F.coalesce(F.col("total_quantity_sold"), zero).alias("total_quantity_sold"),
        F.coalesce(F.col("total_revenue"), zero).alias("total_revenue"),
        F.coalesce(F.col("avg_sale_amount"), F.lit(0.0)).alias("avg_sale_amount"),
        buyers.alias("unique_customers"),
        F.coalesce(F.try_divide(buyers, F.col("_all_buyers")), F.lit(0.0)).alias("customer_penetration"),
        "last_sale_date",
        first_match(
            [(sales >= 100, "Best Seller"), (sales >= 50, "Popular"), (sales >= 10, "Average"), (sales > 0, "Slow Moving")],
            "No Sales",
        ).alias("performance_category"),
    )


def content_features(products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Popularity, mean sold line value and reach per cleaned product, with
    the mean popularity and size of its category (null for a null category)."""
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("popularity_score"),
        F.avg("line_value").alias("avg_price_sold"),
        F.countDistinct("customer_id").alias("customer_reach"),
    )
    zero = F.lit(0).cast("bigint")
    per_product = products_clean.select("product_id", "category", "price").join(agg, "product_id", "left").select(
        "product_id",
        "category",
        "price",
        F.coalesce(F.col("popularity_score"), zero).alias("popularity_score"),
        F.coalesce(F.col("avg_price_sold"), F.lit(0.0)).alias("avg_price_sold"),
        F.coalesce(F.col("customer_reach"), zero).alias("customer_reach"),
    )
    per_category = (
        per_product.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.avg("popularity_score").alias("category_popularity"), F.count(F.lit(1)).alias("category_size"))
    )
    return per_product.join(per_category, "category", "left").select(
        "product_id",
        "category",
        "price",
        "popularity_score",
        "avg_price_sold",
        "customer_reach",
        "category_popularity",
        "category_size",
    )


def customer_behavior(lines: DataFrame) -> DataFrame:
    """Per buyer: spend, mean line value, line count, distinct products,
    first and last order and lifetime in whole elapsed days."""
    agg = lines.groupBy("customer_id").agg(
        F.sum("line_value").alias("total_spent"),
        F.avg("line_value").alias("avg_order_value"),
        F.count(F.lit(1)).alias("num_orders"),
        F.countDistinct("product_id").alias("unique_products"),
        F.min("timestamp").alias("first_order"),
        F.max("timestamp").alias("last_order"),
    )
    return agg.withColumn(
        "lifetime_days", F.timestamp_diff("DAY", F.col("first_order"), F.col("last_order")).cast("int")
    )


# Right-closed spend bands in VND: (lower, upper] -> label; the last is open.
VALUE_BANDS = [
    ("Low Value", 0, 1_000_000),
    ("Medium Value", 1_000_000, 5_000_000),
    ("High Value", 5_000_000, 10_000_000),
    ("VIP", 10_000_000, None),
]


def value_band(spent):
    """Spend band label, null for spend <= 0 or null."""
    pairs = []
    for label, lo, hi in VALUE_BANDS:
        cond = spent > lo if hi is None else (spent > lo) & (spent <= hi)
        pairs.append((cond, label))
    return first_match(pairs, None)


def value_segments(behavior: DataFrame) -> DataFrame:
    """Buyers per spend band, one row per band including empty ones."""
    spark = behavior.sparkSession
    labels = spark.createDataFrame([(b[0], i) for i, b in enumerate(VALUE_BANDS)], "value_segment string, _o int")
    counts = (
        behavior.select(value_band(F.col("total_spent")).alias("value_segment"))
        .where(F.col("value_segment").isNotNull())
        .groupBy("value_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        labels.join(counts, "value_segment", "left")
        .select("value_segment", F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def product_performance(products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sold product: units, revenue, lines, buyers, catalogue columns,
    revenue per unit and buyer penetration in percent."""
    agg = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("line_value").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
    )
    catalogue = products_clean.select("product_id", "product_name", "category", "brand", "price")
    return (
        agg.join(catalogue, "product_id", "left")
        .crossJoin(F.broadcast(_buyer_count(lines)))
        .select(
            "product_id",
            "quantity",
            "revenue",
            "orders",
            "buyers",
            "product_name",
            "category",
            "brand",
            "price",
            F.try_divide(F.col("revenue"), F.col("quantity")).alias("revenue_per_unit"),
            F.try_divide(100.0 * F.col("buyers"), F.col("_all_buyers")).alias("penetration_pct"),
        )
    )


def category_performance(performance: DataFrame, products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_performance`` rolled up to the cleaned catalogue category.

    ``buyers_summed`` adds per-product buyer counts (a person counts once per
    product); ``buyers_distinct`` counts people once per category, from the
    distinct (product, customer) pairs so the line table is reduced before
    it meets the catalogue.
    """
    pairs = lines.select("product_id", "customer_id").distinct()
    distinct_buyers = (
        pairs.join(products_clean.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.countDistinct("customer_id").alias("buyers_distinct"))
    )
    rolled = performance.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("orders").alias("orders"),
        F.sum("buyers").alias("buyers_summed"),
        F.count(F.lit(1)).alias("products_sold"),
        F.avg("price").alias("avg_list_price"),
    )
    return rolled.join(distinct_buyers, rolled["category"].eqNullSafe(distinct_buyers["category"]), "left").select(
        rolled["category"],
        "revenue",
        "quantity",
        "orders",
        "buyers_summed",
        F.coalesce("buyers_distinct", F.lit(0).cast("bigint")).alias("buyers_distinct"),
        "products_sold",
        "avg_list_price",
        (F.col("revenue") / F.col("products_sold")).alias("revenue_per_product"),
    )


# Reference SQL (DuckDB) for the feature tables, used by the tests.
CUSTOMER_FEATURES_SQL = f"""WITH {VALID_LINES}, {CLEAN_CUSTOMERS},
agg AS (SELECT customer_id, count(*) AS n, sum(line_value) AS spent,
               count(DISTINCT product_id) AS up, count(DISTINCT category) AS uc,
               min(CAST(timestamp AS DATE)) AS first_d, max(CAST(timestamp AS DATE)) AS last_d
        FROM valid GROUP BY customer_id)
SELECT c.customer_id, coalesce(n, 0) AS total_transactions, coalesce(spent, 0) AS total_spent,
       CASE WHEN coalesce(n, 0) > 0 THEN spent / n ELSE 0.0 END AS avg_order_value,
       coalesce(up, 0) AS unique_products, coalesce(uc, 0) AS unique_categories,
       first_d AS first_purchase_date, last_d AS last_purchase_date,
       CAST(date_diff('day', last_d, DATE '2026-07-01') AS INT) AS recency_days,
       CAST(date_diff('day', first_d, last_d) AS INT) AS customer_lifetime_days
FROM clean_customers c LEFT JOIN agg a ON c.customer_id = a.customer_id"""

CUSTOMER_RULE_SEGMENTS_SQL = f"""WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_id, recency_days, total_transactions, total_spent,
  CASE WHEN recency_days <= 30 AND total_transactions >= 5 AND total_spent >= 1000000 THEN 'Champions'
       WHEN recency_days <= 60 AND total_transactions >= 3 THEN 'Loyal Customers'
       WHEN recency_days <= 90 AND total_spent >= 500000 THEN 'Potential Loyalists'
       WHEN recency_days <= 180 THEN 'New Customers'
       WHEN recency_days > 180 AND total_transactions >= 3 THEN 'At Risk'
       WHEN recency_days > 365 THEN 'Hibernating'
       ELSE 'Lost Customers' END AS customer_segment
FROM f"""

PRODUCT_FEATURES_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
agg AS (SELECT product_id, count(*) AS s, sum(quantity) AS q, sum(line_value) AS r,
               avg(line_value) AS a, count(DISTINCT customer_id) AS u,
               max(CAST(timestamp AS DATE)) AS last_d FROM valid GROUP BY product_id),
b AS (SELECT count(DISTINCT customer_id) AS nb FROM valid)
SELECT p.product_id, coalesce(s, 0) AS total_sales, coalesce(q, 0) AS total_quantity_sold,
       coalesce(r, 0) AS total_revenue, coalesce(a, 0.0) AS avg_sale_amount,
       coalesce(u, 0) AS unique_customers, coalesce(u, 0) / nb AS customer_penetration,
       last_d AS last_sale_date,
       CASE WHEN coalesce(s, 0) >= 100 THEN 'Best Seller' WHEN coalesce(s, 0) >= 50 THEN 'Popular'
            WHEN coalesce(s, 0) >= 10 THEN 'Average' WHEN coalesce(s, 0) > 0 THEN 'Slow Moving'
            ELSE 'No Sales' END AS performance_category
FROM clean_products p LEFT JOIN agg USING (product_id) CROSS JOIN b"""

CONTENT_FEATURES_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
agg AS (SELECT product_id, count(*) AS ps, avg(line_value) AS aps, count(DISTINCT customer_id) AS cr
        FROM valid GROUP BY product_id),
pp AS (SELECT p.product_id, p.category, p.price, coalesce(ps, 0) AS popularity_score,
              coalesce(aps, 0.0) AS avg_price_sold, coalesce(cr, 0) AS customer_reach
       FROM clean_products p LEFT JOIN agg USING (product_id)),
cat AS (SELECT category, avg(popularity_score) AS category_popularity, count(*) AS category_size
        FROM pp WHERE category IS NOT NULL GROUP BY category)
SELECT pp.*, category_popularity, category_size FROM pp LEFT JOIN cat USING (category)"""

CUSTOMER_BEHAVIOR_SQL = f"""WITH {VALID_LINES}
SELECT customer_id, sum(line_value) AS total_spent, avg(line_value) AS avg_order_value,
       count(*) AS num_orders, count(DISTINCT product_id) AS unique_products,
       min(timestamp) AS first_order, max(timestamp) AS last_order,
       CAST(date_sub('day', min(timestamp), max(timestamp)) AS INT) AS lifetime_days
FROM valid GROUP BY customer_id"""

VALUE_SEGMENTS_SQL = f"""WITH b AS ({CUSTOMER_BEHAVIOR_SQL}),
labels(value_segment, lo, hi) AS (VALUES ('Low Value', 0, 1000000), ('Medium Value', 1000000, 5000000),
  ('High Value', 5000000, 10000000), ('VIP', 10000000, NULL))
SELECT value_segment, count(b.customer_id) AS customers
FROM labels LEFT JOIN b ON b.total_spent > lo AND (hi IS NULL OR b.total_spent <= hi)
GROUP BY value_segment"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
agg AS (SELECT product_id, sum(quantity) AS quantity, sum(line_value) AS revenue, count(*) AS orders,
               count(DISTINCT customer_id) AS buyers FROM valid GROUP BY product_id),
b AS (SELECT count(DISTINCT customer_id) AS nb FROM valid)
SELECT a.product_id, quantity, revenue, orders, buyers, p.product_name, p.category, p.brand, p.price,
       revenue / quantity AS revenue_per_unit, 100.0 * buyers / nb AS penetration_pct
FROM agg a LEFT JOIN clean_products p USING (product_id) CROSS JOIN b"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {VALID_LINES}, {CLEAN_PRODUCTS},
perf AS ({PRODUCT_PERFORMANCE_SQL}),
d AS (SELECT p.category, count(DISTINCT v.customer_id) AS bd
      FROM valid v LEFT JOIN clean_products p USING (product_id) GROUP BY p.category)
SELECT perf.category, sum(revenue) AS revenue, sum(quantity) AS quantity, sum(orders) AS orders,
       sum(buyers) AS buyers_summed, any_value(d.bd) AS buyers_distinct, count(*) AS products_sold,
       avg(price) AS avg_list_price, sum(revenue) / count(*) AS revenue_per_product
FROM perf LEFT JOIN d ON perf.category IS NOT DISTINCT FROM d.category GROUP BY perf.category"""


def customer_360(
    customers_clean: DataFrame,
    features_df: DataFrame,
    rule_segments: DataFrame,
    rfm_segments_df: DataFrame,
    value_bands: DataFrame,
) -> DataFrame:
    """One wide row per cleaned customer for CRM export: age group,
    purchase features, rule segment, RFM segment and spend band (the last
    two null for customers without valid lines)."""
    return (
        customers_clean.select("customer_id", "age_group")
        .join(features_df.select("customer_id", "total_transactions", "total_spent", "recency_days"), "customer_id", "left")
        .join(rule_segments, "customer_id", "left")
        .join(rfm_segments_df, "customer_id", "left")
        .join(value_bands, "customer_id", "left")
        .select(
            "customer_id",
            "age_group",
            "total_transactions",
            "total_spent",
            "recency_days",
            "customer_segment",
            "rfm_segment",
            "value_segment",
        )
    )
