"""Sales reports and KPI sheets.

Each KPI sheet is a handful of global aggregates (partial aggregation on
every partition, one tiny final merge) cross-joined as one-row frames.
Trailing windows count back from an explicit ``as_of`` instead of the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import as_of_literal
from martlens.functions.ranking import exact_percentiles, top_k
from martlens.operators.sql_fragments import CLEAN_CUSTOMERS, VALID_LINES


def _pct(num, den):
    return F.try_divide(100.0 * num, den)


def sales_overview(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Headline figures over the raw registers and the valid lines."""
    sales = lines.agg(
        F.sum("line_value").alias("total_revenue"),
        F.avg("line_value").alias("avg_line_value"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("transactions"),
    )
    registered = customers.agg(F.countDistinct("customer_id").alias("registered_customers"))
    catalogue = products.agg(F.countDistinct("product_id").alias("products"))
    return sales.crossJoin(registered).crossJoin(catalogue).select(
        "total_revenue",
        "avg_line_value",
        "registered_customers",
        "active_customers",
        "products",
        "transactions",
        _pct(F.col("active_customers"), F.col("registered_customers")).alias("activation_pct"),
    )


def category_sales(lines: DataFrame) -> DataFrame:
    """Revenue, units and lines per category as stored on the line."""
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.sum("line_value").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue per calendar date with sales."""
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.sum("line_value").alias("revenue"))
        .orderBy("date")
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Revenue per hour of day."""
    return (
        lines.where(F.col("timestamp").isNotNull())
        .groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.sum("line_value").alias("revenue"))
        .orderBy("hour")
    )


def customer_demographics(customers_clean: DataFrame, top_cities: int = 10) -> DataFrame:
    """Customers per gender value, and the largest cities."""
    gender = (
        customers_clean.where(F.col("gender").isNotNull())
        .groupBy(F.col("gender").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("gender").alias("dimension"), "value", "count")
    )
    cities = customers_clean.where(F.col("city").isNotNull()).groupBy(F.col("city").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    city = top_k(cities, [F.desc("count"), F.asc("value")], top_cities).select(
        F.lit("city").alias("dimension"), "value", "count"
    )
    return gender.unionByName(city)


def registration_trend(customers_clean: DataFrame) -> DataFrame:
    """Registrations per calendar month 'yyyy-MM'."""
    return (
        customers_clean.where(F.col("registration_date").isNotNull())
        .groupBy(F.date_format("registration_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("registrations"))
        .orderBy("month")
    )


def equal_width_histogram(values: DataFrame, column: str, measure: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with ``bins`` bins; bin i covers
    [lo + (i-1)w, lo + iw) and the last bin also takes the maximum.  Every
    bin is returned, empty ones with count 0."""
    x = F.col(column).cast("double")
    vals = values.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((F.col("x") - lo) / w).cast("int") + 1
    adjusted = (
        F.when(w == 0, F.lit(1))  # equal values all lie in the first bin
        .when(F.col("x") < lo + (F.col("_b") - 1) * w, F.col("_b") - 1)
        .when(F.col("x") >= lo + F.col("_b") * w, F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = (
        vals.crossJoin(F.broadcast(stats))
        .withColumn("_b", F.when(w == 0, F.lit(1)).otherwise(guess))
        .withColumn("bin", F.least(F.lit(bins), F.greatest(F.lit(1), adjusted)))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = stats.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return all_bins.join(binned, "bin", "left").select(
        F.lit(measure).alias("measure"),
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * w).alias("lower"),
        (lo + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
    )


def categories_per_buyer(lines: DataFrame) -> DataFrame:
    """Distinct non-null categories per buyer (0 when all are null)."""
    return lines.groupBy("customer_id").agg(F.countDistinct("category").alias("categories"))


def category_diversity(lines: DataFrame) -> DataFrame:
    """Mean and maximum categories per buyer and single-category buyers."""
    per = categories_per_buyer(lines)
    return per.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.avg("categories").alias("mean_categories"),
        F.max("categories").alias("max_categories"),
        F.count_if(F.col("categories") == 1).alias("single_category_buyers"),
    ).withColumn("single_category_pct", _pct(F.col("single_category_buyers"), F.col("buyers")))


def revenue_kpis(lines: DataFrame) -> DataFrame:
    """Total, mean and exact median line value."""
    totals = lines.agg(F.sum("line_value").alias("total_revenue"), F.avg("line_value").alias("mean_line_value"))
    median = exact_percentiles(lines, "line_value", [0.5]).select(F.col("edges")[0].alias("median_line_value"))
    return totals.crossJoin(median)


def _buyer_totals(lines: DataFrame) -> DataFrame:
    """One row over all buyers: how many, their lines and revenue, and those
    with several lines or categories."""
    per_buyer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("line_value").alias("_value"), F.countDistinct("category").alias("_k")
    )
    return per_buyer.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_lines"),
        F.sum("_value").alias("total_revenue"),
        F.count_if(F.col("_n") > 1).alias("repeat_buyers"),
        F.count_if(F.col("_k") > 1).alias("multi_category_buyers"),
    )


def _basket_totals(lines: DataFrame) -> DataFrame:
    """One row: baskets, and those with several lines."""
    per_basket = lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_basket.agg(F.count(F.lit(1)).alias("_baskets"), F.count_if(F.col("_n") > 1).alias("_multi"))


def _customer_columns() -> list[Column]:
    active = F.col("active_customers")
    return [
        F.col("registered_customers"),
        active,
        _pct(active, F.col("registered_customers")).alias("activation_pct"),
        F.try_divide(F.col("_lines"), active).alias("avg_orders_per_buyer"),
        F.try_divide(F.col("total_revenue"), active).alias("avg_revenue_per_buyer"),
    ]


def _loyalty_columns() -> list[Column]:
    buyers = F.col("active_customers")
    return [
        F.col("repeat_buyers"),
        _pct(F.col("repeat_buyers"), buyers).alias("repeat_buyer_pct"),
        F.col("multi_category_buyers"),
        _pct(F.col("multi_category_buyers"), buyers).alias("multi_category_pct"),
        _pct(F.col("_multi"), F.col("_baskets")).alias("multi_item_basket_pct"),
    ]


def customer_kpis(customers_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Registered and active customers, activation and per-buyer means."""
    registered = customers_clean.agg(F.count(F.lit(1)).alias("registered_customers"))
    return registered.crossJoin(_buyer_totals(lines)).select(*_customer_columns())


def product_kpis(products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue size, products sold, sell-through, mean list price and the
    cleaned catalogue category with the highest revenue."""
    catalogue = products_clean.agg(
        F.count(F.lit(1)).alias("catalogue_size"), F.avg("price").alias("avg_list_price")
    )
    sold = lines.groupBy("product_id").agg(F.sum("line_value").alias("_revenue"))
    per_category = (
        sold.join(products_clean.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.sum("_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_sold"))
    )
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("_revenue")).alias("_less"), "category")))
    totals = per_category.agg(F.coalesce(F.sum("_sold"), F.lit(0)).alias("products_sold"), best.alias("_best"))
    return catalogue.crossJoin(totals).select(
        "catalogue_size",
        "products_sold",
        _pct(F.col("products_sold"), F.col("catalogue_size")).alias("sell_through_pct"),
        "avg_list_price",
        F.col("_best.category").alias("best_category"),
        (-F.col("_best._less")).alias("best_category_revenue"),
    )


def operational_kpis(lines: DataFrame) -> DataFrame:
    """Period length, lines and revenue per day, busiest hour and weekday."""
    dated = lines.where(F.col("timestamp").isNotNull()).select(
        "timestamp", "line_value", F.hour("timestamp").alias("hour"), F.date_format("timestamp", "EEEE").alias("weekday")
    )
    # By hour, by weekday and in total, from one pass.
    level = F.grouping_id("hour", "weekday").alias("_level")
    sums = dated.groupingSets([["hour"], ["weekday"], []], "hour", "weekday").agg(
        level,
        F.count(F.lit(1)).alias("_n"),
        F.sum("line_value").alias("_revenue"),
        F.timestamp_diff("DAY", F.min("timestamp"), F.max("timestamp")).cast("int").alias("_days"),
    )
    busiest = lambda at, name: F.min(F.when(F.col("_level") == at, F.struct((-F.col("_n")).alias("_less"), name)))[name]
    total = lambda name: F.max(F.when(F.col("_level") == 3, F.col(name)))
    days = F.when(F.col("period_days") > 0, F.col("period_days"))
    return sums.agg(
        total("_days").alias("period_days"),
        total("_n").alias("_n"),
        total("_revenue").alias("_revenue"),
        busiest(1, "hour").alias("peak_hour"),
        busiest(2, "weekday").alias("peak_weekday"),
    ).select(
        "period_days",
        (F.col("_n") / days).alias("lines_per_day"),
        (F.col("_revenue") / days).alias("revenue_per_day"),
        "peak_hour",
        "peak_weekday",
    )


def loyalty_kpis(lines: DataFrame) -> DataFrame:
    """Repeat and multi-category buyers, and the share of multi-item baskets."""
    return _buyer_totals(lines).crossJoin(_basket_totals(lines)).select(*_loyalty_columns())


def trailing_window(lines: DataFrame, days: int, as_of: _dt.datetime | None = None) -> DataFrame:
    """Lines with timestamp in [as_of - days, as_of], both ends included.

    The bounds are literals, so the filter reaches the Parquet scan."""
    end = as_of_literal(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    return lines.where((F.col("timestamp") >= start) & (F.col("timestamp") <= end))


def dashboard_totals(
    customers: DataFrame, products: DataFrame, lines: DataFrame, as_of: _dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """All-time customer and product counts and the trailing window's lines
    and revenue (0 when empty)."""
    recent = trailing_window(lines, days, as_of).agg(
        F.count(F.lit(1)).alias("recent_lines"),
        F.coalesce(F.sum("line_value"), F.lit(0).cast("bigint")).alias("recent_revenue"),
    )
    return (
        customers.agg(F.countDistinct("customer_id").alias("total_customers"))
        .crossJoin(products.agg(F.countDistinct("product_id").alias("total_products")))
        .crossJoin(recent)
    )


def executive_kpis(customers_clean: DataFrame, products_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """The revenue, customer, product, operational and loyalty figures in one
    row.  Sheets share their sums, so the lines are read five times: by
    buyer, basket, product, time and value."""
    median = exact_percentiles(lines, "line_value", [0.5]).select(F.col("edges")[0].alias("median_line_value"))
    product, operational = product_kpis(products_clean, lines), operational_kpis(lines)
    sums = customers_clean.agg(F.count(F.lit(1)).alias("registered_customers"))
    for part in (_buyer_totals(lines), _basket_totals(lines), median, product, operational):
        sums = sums.crossJoin(part)
    return sums.select(
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("_lines")).alias("mean_line_value"),
        "median_line_value",
        *_customer_columns(),
        *product.columns,
        *operational.columns,
        *_loyalty_columns(),
    )


def dataset_manifest(customers: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Row counts, time span, catalogue categories and stored revenue of the
    raw tables, repeats included and without any validity filter."""
    tx = transactions.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sum("total_amount").alias("total_revenue"),
    )
    prod = products.agg(
        F.count(F.lit(1)).alias("products"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )
    cust = customers.agg(F.count(F.lit(1)).alias("customers"))
    return cust.crossJoin(prod).crossJoin(tx).select(
        "customers", "products", "transactions", "first_timestamp", "last_timestamp", "categories", "total_revenue"
    )


def approx_revenue_quantiles(lines: DataFrame, probs=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of line value; each is a value that occurs and
    its rank error is at most about 1 / ``accuracy`` of the line count."""
    probs = probs or [round(0.1 * i, 1) for i in range(1, 10)]
    est = lines.agg(F.percentile_approx("line_value", probs, accuracy).alias("_v"))
    q = F.array(*[F.lit(float(p)) for p in probs])
    return est.select(F.posexplode("_v").alias("_pos", "_value")).select(
        F.element_at(q, F.col("_pos") + 1).alias("q"), F.col("_value").cast("bigint").alias("value")
    )


def approx_product_reach(lines: DataFrame, rsd: float = 0.04) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product."""
    return lines.groupBy("product_id").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))


# Reference SQL (DuckDB) for the reports, used by the tests.
SALES_OVERVIEW_SQL = f"""WITH {VALID_LINES},
s AS (SELECT sum(line_value) AS total_revenue, avg(line_value) AS avg_line_value,
             count(DISTINCT customer_id) AS active_customers, count(*) AS transactions FROM valid),
c AS (SELECT count(DISTINCT customer_id) AS registered_customers FROM customers),
p AS (SELECT count(DISTINCT product_id) AS products FROM products)
SELECT total_revenue, avg_line_value, registered_customers, active_customers, products, transactions,
       100.0 * active_customers / registered_customers AS activation_pct FROM s, c, p"""

CATEGORY_SALES_SQL = f"""WITH {VALID_LINES}
SELECT category, sum(line_value) AS revenue, sum(quantity) AS quantity, count(*) AS lines
FROM valid WHERE category IS NOT NULL GROUP BY category"""

DAILY_SALES_SQL = f"""WITH {VALID_LINES}
SELECT CAST(timestamp AS DATE) AS date, sum(line_value) AS revenue FROM valid
WHERE timestamp IS NOT NULL GROUP BY 1"""

HOURLY_SALES_SQL = f"""WITH {VALID_LINES}
SELECT CAST(hour(timestamp) AS INT) AS hour, sum(line_value) AS revenue FROM valid
WHERE timestamp IS NOT NULL GROUP BY 1"""

CUSTOMER_DEMOGRAPHICS_SQL = f"""WITH {CLEAN_CUSTOMERS},
g AS (SELECT 'gender' AS dimension, gender AS value, count(*) AS count FROM clean_customers
      WHERE gender IS NOT NULL GROUP BY gender),
c AS (SELECT 'city' AS dimension, city AS value, count(*) AS count FROM clean_customers
      WHERE city IS NOT NULL GROUP BY city ORDER BY count DESC, city LIMIT 10)
SELECT * FROM g UNION ALL SELECT * FROM c"""

REGISTRATION_TREND_SQL = f"""WITH {CLEAN_CUSTOMERS}
SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS registrations FROM clean_customers
WHERE registration_date IS NOT NULL GROUP BY 1"""

CATEGORY_DIVERSITY_SQL = f"""WITH {VALID_LINES},
k AS (SELECT customer_id, count(DISTINCT category) AS k FROM valid GROUP BY customer_id)
SELECT count(*) AS buyers, avg(k) AS mean_categories, max(k) AS max_categories,
       count(*) FILTER (WHERE k = 1) AS single_category_buyers,
       100.0 * count(*) FILTER (WHERE k = 1) / count(*) AS single_category_pct FROM k"""

REVENUE_KPIS_SQL = f"""WITH {VALID_LINES}
SELECT sum(line_value) AS total_revenue, avg(line_value) AS mean_line_value,
       quantile_cont(line_value, 0.5) AS median_line_value FROM valid"""

CUSTOMER_KPIS_SQL = f"""WITH {VALID_LINES}, {CLEAN_CUSTOMERS},
r AS (SELECT count(*) AS registered_customers FROM clean_customers),
s AS (SELECT count(DISTINCT customer_id) AS a, count(*) AS n, sum(line_value) AS rev FROM valid)
SELECT registered_customers, a AS active_customers, 100.0 * a / registered_customers AS activation_pct,
       n / a AS avg_orders_per_buyer, rev / a AS avg_revenue_per_buyer FROM r, s"""

OPERATIONAL_KPIS_SQL = f"""WITH {VALID_LINES}, d AS (SELECT * FROM valid WHERE timestamp IS NOT NULL),
s AS (SELECT CAST(date_sub('day', min(timestamp), max(timestamp)) AS INT) AS period_days,
             count(*) AS n, sum(line_value) AS rev FROM d),
h AS (SELECT CAST(hour(timestamp) AS INT) AS peak_hour FROM d GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
w AS (SELECT dayname(timestamp) AS peak_weekday FROM d GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT period_days, CASE WHEN period_days > 0 THEN n / period_days END AS lines_per_day,
       CASE WHEN period_days > 0 THEN rev / period_days END AS revenue_per_day, peak_hour, peak_weekday
FROM s, h, w"""

LOYALTY_KPIS_SQL = f"""WITH {VALID_LINES},
b AS (SELECT customer_id, count(*) AS n, count(DISTINCT category) AS k FROM valid GROUP BY customer_id),
t AS (SELECT transaction_id, count(*) AS n FROM valid GROUP BY transaction_id),
bb AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS rep, count(*) FILTER (WHERE k > 1) AS mc FROM b),
tt AS (SELECT count(*) AS baskets, count(*) FILTER (WHERE n > 1) AS multi FROM t)
SELECT rep AS repeat_buyers, 100.0 * rep / buyers AS repeat_buyer_pct, mc AS multi_category_buyers,
       100.0 * mc / buyers AS multi_category_pct, 100.0 * multi / baskets AS multi_item_basket_pct FROM bb, tt"""

DASHBOARD_TOTALS_SQL = f"""WITH {VALID_LINES},
r AS (SELECT count(*) AS recent_lines, coalesce(sum(line_value), 0) AS recent_revenue FROM valid
      WHERE timestamp BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2026-07-01 00:00:00')
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
       (SELECT count(DISTINCT product_id) FROM products) AS total_products, recent_lines, recent_revenue FROM r"""

DATASET_MANIFEST_SQL = """SELECT (SELECT count(*) FROM customers) AS customers, (SELECT count(*) FROM products) AS products,
  count(*) AS transactions, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
  (SELECT list_sort(list(DISTINCT category)) FROM products WHERE category IS NOT NULL) AS categories,
  sum(total_amount) AS total_revenue FROM transactions"""
