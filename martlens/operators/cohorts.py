"""Retention by registration month and the time between purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions.columns import normalized_category
from martlens.operators.cleaning import CLEAN_CUSTOMERS_SQL


def cohort_retention(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of each registration month's customers who buy in each later
    month, up to the month of the last purchase; months without buyers count
    as 0.  Customers without a registration date belong to no cohort."""
    month = lambda c: F.trunc(c, "month")
    members = customers.where(F.col("registration_date").isNotNull()).select("customer_id", month("registration_date").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = lines.where(F.col("timestamp").isNotNull()).select("customer_id", month("timestamp").alias("month")).distinct()
    span = lines.agg(month(F.min("timestamp")).alias("first"), month(F.max("timestamp")).alias("last")).where(F.col("last").isNotNull())
    start = F.greatest(F.add_months("cohort", 1), F.col("first"))
    # One row of bounds beside each cohort, of which there is one a month.
    grid = sizes.crossJoin(F.broadcast(span)).where(start <= F.col("last"))
    grid = grid.select("cohort", "cohort_size", F.explode(F.sequence(start, F.col("last"), F.expr("interval 1 month"))).alias("month"))
    active = members.join(bought, "customer_id").where("month > cohort").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    n = F.coalesce("active", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("month", "yyyy-MM").alias("purchase_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        n.alias("active_customers"),
        (n / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""
WITH clean AS (
  SELECT customer_id, registration_date FROM ({CLEAN_CUSTOMERS_SQL}) AS c WHERE registration_date IS NOT NULL
), valid AS (
  SELECT * FROM transactions WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND quantity > 0 AND price > 0 AND "timestamp" IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min("timestamp")), max("timestamp"), INTERVAL 1 MONTH)) AS m FROM valid
), sizes AS (
  SELECT date_trunc('month', registration_date) AS c, count(*) AS n FROM clean GROUP BY 1
)
SELECT strftime(c, '%Y-%m'), strftime(m, '%Y-%m'), datediff('month', c, m), n, active, active / n FROM (SELECT c, m, n,
  (SELECT count(DISTINCT v.customer_id) FROM valid v JOIN clean k USING (customer_id)
    WHERE date_trunc('month', k.registration_date) = c AND date_trunc('month', v."timestamp") = m) AS active
FROM sizes, months WHERE m > c)
"""


def repeat_purchase_interval(lines: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchase dates in a category, as
    a distribution for each category."""
    dated = lines.where(F.col("timestamp").isNotNull() & F.col("category").isNotNull())
    dates = dated.select("customer_id", normalized_category(F.col("category")).alias("category"), F.to_date("timestamp").alias("day")).distinct()
    # At most one row a day for each customer and category, however many lines.
    before = F.lag("day").over(Window.partitionBy("customer_id", "category").orderBy("day"))
    gaps = dates.select("category", F.date_diff("day", before).alias("interval_days")).where(F.col("interval_days").isNotNull())
    counts = gaps.groupBy("category", "interval_days").agg(F.count(F.lit(1)).alias("intervals"))
    everything = Window.partitionBy("category")
    upto = everything.orderBy("interval_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("intervals").over(everything)
    return counts.select(
        "category",
        "interval_days",
        "intervals",
        (F.col("intervals") / total).alias("share"),
        (F.sum("intervals").over(upto) / total).alias("cumulative_share"),
    )


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, lower(trim(category)) AS category, CAST("timestamp" AS DATE) AS day
  FROM transactions WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND price > 0 AND "timestamp" IS NOT NULL AND category IS NOT NULL
), gaps AS (
  SELECT category, CAST(day - lag(day) OVER (PARTITION BY customer_id, category ORDER BY day) AS INT) AS d FROM days
), counts AS (SELECT category, d, count(*) AS n FROM gaps WHERE d IS NOT NULL GROUP BY ALL)
SELECT category, d, n, n / sum(n) OVER (PARTITION BY category),
  sum(n) OVER (PARTITION BY category ORDER BY d) / sum(n) OVER (PARTITION BY category)
FROM counts
"""
