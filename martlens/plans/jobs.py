"""End-to-end batch jobs: ETL, summary report, lookup-table publication,
upload profiling and file-format round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from martlens.functions.columns import null_if_not_finite
from martlens.functions.ranking import ensure_checkpoint_dir, first_per_key, top_k, top_k_per_group
from martlens.operators import cleaning, features, profile
from martlens.sources import files, uploads
from martlens.sources.schemas import SCHEMAS
from martlens.sources.tables import RetailTables


def load_raw(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> RetailTables:
    """The three raw tables under ``raw_dir`` in ``fmt``, with declared schemas
    (no inference, so phone numbers stay text)."""
    ext = files.normalize_format(fmt)
    root = raw_dir.rstrip("/")
    def read(name: str) -> DataFrame:
        return files.scan(spark, f"{root}/{name}.{ext}", ext, SCHEMAS[name])

    return RetailTables(read("customers"), read("products"), read("transactions"))


def etl_batch_job(spark: SparkSession, raw: RetailTables, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean the raw tables, build customer and product features, and
    publish five tables, and the rejected transaction rows beside the clean
    ones; returns (table_name, row_count) of the five."""
    fmt = files.normalize_format(fmt)
    customers = cleaning.clean_customers(raw.customers)
    products = cleaning.clean_products(raw.products)
    lines = cleaning.valid_lines(raw.transactions)
    tables = {
        "customers_clean": customers,
        "products_clean": products,
        "transactions_clean": cleaning.clean_transactions(raw.transactions),
        "customer_features": features.customer_features(customers, lines),
        "product_features": features.product_features(products, lines),
        "transactions_rejects": cleaning.transaction_rejects(raw.transactions),
    }
    written = files.publish(spark, tables, out_dir, fmt)
    rows = [(name, files.scan(spark, path, fmt, tables[name].schema).count()) for name, path in written.items() if name != "transactions_rejects"]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


REPORT_SCHEMA = StructType(
    [
        StructField("total_revenue", LongType()),
        StructField("avg_order_value", LongType()),
        StructField("total_customers", LongType()),
        StructField("active_customers", LongType()),
        StructField("top_categories", MapType(StringType(), LongType())),
        StructField(
            "top_customers",
            ArrayType(
                StructType(
                    [
                        StructField("rank", IntegerType()),
                        StructField("customer_id", StringType()),
                        StructField("total_spent", LongType()),
                        StructField("transactions", LongType()),
                    ]
                )
            ),
        ),
        StructField("generated_at", TimestampType()),
    ]
)


def analytics_report(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One-row summary: revenue, truncated mean line value, customer counts,
    top five categories (map) and top ten customers (array of structs)."""
    sales = lines.agg(
        F.sum("line_value").alias("total_revenue"),
        F.avg("line_value").cast("bigint").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("active_customers"),
    )
    cats = lines.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("line_value").alias("revenue"))
    top_cats = top_k(cats, [F.desc("revenue"), F.asc("category")], 5).agg(
        F.map_from_entries(F.collect_list(F.struct("category", "revenue"))).alias("top_categories")
    )
    spend = lines.groupBy("customer_id").agg(F.sum("line_value").alias("total_spent"), F.count(F.lit(1)).alias("transactions"))
    top_cust = top_k(spend, [F.desc("total_spent"), F.asc("customer_id")], 10).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), "customer_id", "total_spent", "transactions"))
        ).alias("top_customers")
    )
    registered = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    return sales.crossJoin(registered).crossJoin(top_cats).crossJoin(top_cust).select(
        "total_revenue",
        "avg_order_value",
        "total_customers",
        "active_customers",
        "top_categories",
        "top_customers",
        F.current_timestamp().alias("generated_at"),
    )


def analytics_report_job(spark: SparkSession, raw: RetailTables, out_path: str) -> DataFrame:
    """Write the report as one JSON document and read it back."""
    report = analytics_report(raw.customers, cleaning.valid_lines(raw.transactions))
    files.sink(report.coalesce(1), out_path, "json")
    return files.scan(spark, out_path, "json", REPORT_SCHEMA)


def publish_lookup_tables(spark: SparkSession, raw: RetailTables, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Publish the raw tables unchanged, laid out for lookups: customers by
    customer_id, products by product_id, transactions by customer_id with
    the newest purchases first.  Range partitioning keeps each key in one
    file range, so Parquet min/max statistics skip the rest on a lookup."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {
        "customers": raw.customers.repartitionByRange(n, "customer_id").sortWithinPartitions("customer_id"),
        "products": raw.products.repartitionByRange(n, "product_id").sortWithinPartitions("product_id"),
        # By both columns, so that a customer with a large share of all lines is spread over files.
        "transactions": raw.transactions.repartitionByRange(n, F.col("customer_id"), F.col("timestamp").desc()).sortWithinPartitions(
            "customer_id", F.col("timestamp").desc()
        ),
    }
    written = files.publish(spark, tables, out_dir, "parquet")
    rows = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def round_trip_job(spark: SparkSession, raw: RetailTables, folder: str, fmt: str) -> DataFrame:
    """Write the three raw tables in ``fmt`` and read them back."""
    tables = {
        "customers": (raw.customers, SCHEMAS["customers"]),
        "products": (raw.products, SCHEMAS["products"]),
        "transactions": (raw.transactions, SCHEMAS["transactions"]),
    }
    return files.round_trip(spark, tables, folder, fmt)


def upload_cells(landing: DataFrame) -> DataFrame:
    """All parsed cells of the landing folder as (file_id, row_key,
    column_index, column_name, value).  CSV and text rows are keyed by their
    row number; JSON columns have no order, so their index is 0."""
    csv_txt = uploads.scan_mixed_csv(landing).unionByName(uploads.scan_text(landing)).select(
        "file_id", F.col("row_number").cast("string").alias("row_key"), "column_index", "column_name", "value"
    )
    return csv_txt.unionByName(uploads.scan_json_document(landing).withColumn("column_index", F.lit(0)))


def upload_profiles(cells: DataFrame) -> DataFrame:
    """One row per parsed file: its size and the profiles of its columns.

    ``columns`` holds types, missing values and statistics; ``preview`` the
    first ten rows; ``financial`` the money columns; ``text`` the most
    frequent values of the first three text columns.  A column whose values
    all parse as numbers is numeric; infinities and NaN count as missing.
    Groups are columns of one file, so the size of an upload bounds them.
    """
    column = ["file_id", "column_index", "column_name"]
    numeric = F.col("is_numeric")
    kinds = profile.profile_normalize(cells, column).select(*column, "is_numeric")
    number = F.when(numeric, null_if_not_finite(F.col("value").try_cast("double")))
    values = cells.join(kinds, column).withColumn("number", number)
    values = values.withColumn("value", F.when(~numeric | F.col("number").isNotNull(), F.col("value")))
    rows = cells.groupBy("file_id").agg(F.countDistinct("row_key").alias("n_rows"))
    stats = values.groupBy(*column, "is_numeric").agg(
        F.count("value").alias("count"),
        F.countDistinct("value").alias("distinct"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("logical_bytes"),
        F.coalesce(F.avg(F.char_length("value")), F.lit(0.0)).alias("mean_length"),
        F.sum("number").alias("total"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("std"),
        F.min("number").alias("min"),
        F.percentile("number", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("number").alias("max"),
    )
    frequent = values.where(~numeric & F.col("value").isNotNull()).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("count"))
    frequent = top_k_per_group(frequent, column, [F.desc("count"), F.asc("value")], 5)
    frequent = frequent.groupBy(*column).agg(F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("top_values"))
    position = F.row_number().over(Window.partitionBy("file_id").orderBy("column_index", "column_name"))
    text = lambda c: F.when(~numeric, F.col(c))
    columns = stats.join(frequent, column, "left").join(rows, "file_id").select(
        "file_id",
        "n_rows",
        F.struct(
            position.alias("position"),
            "column_name",
            F.when(numeric, "double").otherwise("string").alias("data_type"),
            F.col("n_rows").alias("rows"),
            (F.col("n_rows") - F.col("count")).alias("nulls"),
            "logical_bytes",
            "count",
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            "max",
            text("distinct").alias("unique"),
            F.get("top_values", F.lit(0))["value"].alias("top"),
            F.get("top_values", F.lit(0))["count"].alias("freq"),
        ).alias("column"),
        F.when(
            numeric & (F.col("count") > 0) & profile.is_money_name(F.col("column_name")),
            F.struct("column_name", "total", "mean", "max", "min"),
        ).alias("money"),
        F.when(
            ~numeric, F.struct(position.alias("position"), "column_name", F.col("distinct").alias("distinct_values"), "mean_length", "top_values")
        ).alias("text"),
    )
    profiles = columns.groupBy("file_id", "n_rows").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.sort_array(F.collect_list("column")).alias("columns"),
        F.sort_array(F.collect_list("money")).alias("financial"),
        F.slice(F.sort_array(F.collect_list("text")), 1, 3).alias("text"),
    )
    some_total = F.exists("financial", lambda m: m["total"] != 0)
    profiles = profiles.withColumn("financial", F.when(some_total, F.col("financial")).otherwise(F.slice("financial", 1, 0)))

    order = [F.col("row_key").try_cast("long").asc_nulls_last(), F.col("row_key")]
    first = values.withColumn("row", F.dense_rank().over(Window.partitionBy("file_id").orderBy(*order))).where("row <= 10")
    shown = F.struct("column_index", "column_name", F.coalesce("value", F.lit("N/A")).alias("value"))
    preview = first.groupBy("file_id", "row").agg(F.sort_array(F.collect_list(shown)).alias("cells"))
    named = F.transform("cells", lambda c: F.struct(c["column_name"].alias("column_name"), c["value"].alias("value")))
    preview = preview.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("row", named.alias("cells")))).alias("preview"))
    return profiles.join(preview, "file_id")


def upload_profiling_job(spark: SparkSession, landing: DataFrame, out_dir: str) -> DataFrame:
    """Parse every data file, profile it and add one
    ``<stem>_analysis.json`` report per parsed file to the landing folder
    (written as ``out_dir/uploaded_files``), in place of an earlier one.  Files that fail are reported
    with status 'failed' and never stop the job."""
    ensure_checkpoint_dir(spark)
    data = uploads.data_files(landing)
    # Every file is parsed once, and every profile reads the stored cells.
    profiles = upload_profiles(upload_cells(landing).checkpoint()).checkpoint()
    status = data.join(profiles.select("file_id", "n_rows", "n_columns"), "file_id", "left").select(
        "file_id",
        "file_name",
        F.when(F.col("n_rows").isNotNull(), "parsed").when(F.col("extension") == "xlsx", "unsupported").otherwise("failed").alias("status"),
        "n_rows",
        "n_columns",
    )
    document = F.struct(
        "file_name", F.struct("n_rows", "n_columns").alias("shape"), "columns", "preview", "financial", "text"
    )
    # File ids are unique, so shifting them past the largest gives new ones.
    ids = landing.agg((F.max("file_id") - F.min("file_id") + 1).alias("shift"))
    reports = data.join(profiles, "file_id").crossJoin(F.broadcast(ids)).select(
        (F.col("file_id") + F.col("shift")).alias("file_id"),
        F.concat("folder", F.regexp_replace("file_name", r"\.[^.]*$", ""), F.lit(uploads.REPORT_SUFFIX)).alias("path"),
        F.localtimestamp().cast("timestamp_ntz").alias("modified_at"),
        F.encode(F.to_json(document, {"ignoreNullFields": "false"}), "UTF-8").alias("content"),
    )
    # A new report replaces the one of the same name; of files that differ only in extension the last one's stays.
    reports = first_per_key(reports, "path", [F.desc("file_id")]).checkpoint()
    others = landing.join(reports.select("path"), "path", "left_anti")
    files.publish(spark, {"uploaded_files": others.unionByName(reports)}, out_dir, "parquet")
    return status
