"""Profiles of any table: column types and nulls, descriptive statistics,
preview, money columns and text columns; and normalisation of parsed
upload cells.

Every profile is a fixed number of jobs whatever the column count: column
statistics are computed in one aggregate, or after unpivoting the columns
into long (column, value) rows that one shuffle groups together.  Quartiles
are exact and computed with the distributed order-statistics helper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from martlens.functions.ranking import grouped_exact_percentiles, top_k_per_group

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
FLOATING_TYPES = (FloatType, DoubleType)

# Lower-case name fragments that mark a numeric column as money.
MONEY_WORDS = (
    "price", "amount", "revenue", "cost", "salary", "income", "profit", "sales", "value", "total", "sum",
    "fee", "charge",
)


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN / +-infinity in a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING_TYPES):
        return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return c.isNull()


def _type_name(dt) -> str:
    name = dt.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, row count, nulls
    (NaN and infinities count as null) and logical bytes of the values."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(df, f.name)).alias(f"_n{i}"))
        aggs.append(F.coalesce(F.sum(F.octet_length(F.col(f.name).cast("string"))), F.lit(0)).cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"),
            F.col(f"_b{i}").alias("logical_bytes"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*entries)))


def _long_form(df: DataFrame, columns: list[str], as_double: bool) -> DataFrame:
    """(column_name, value) rows for ``columns``, missing values dropped."""
    cast = "double" if as_double else "string"
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(_missing(df, c), F.lit(None)).otherwise(F.col(c)).cast(cast).alias("value"),
            )
            for c in columns
        ]
    )
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def profile_describe(df: DataFrame) -> DataFrame:
    """Numeric columns: count, mean, sample std, min, exact quartiles, max.
    Other columns (compared as text): count, distinct values, most frequent
    value (ties to the smallest) and its frequency."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    text = [f.name for f in df.schema.fields if not isinstance(f.dataType, NUMERIC_TYPES)]
    parts = []
    if numeric:
        cells = _long_form(df, numeric, as_double=True)
        stats = cells.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        quart = grouped_exact_percentiles(cells, [0.25, 0.5, 0.75])
        names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
        parts.append(
            names.join(stats, "column_name", "left")
            .join(quart, "column_name", "left")
            .select(
                "column_name",
                F.lit("numeric").alias("kind"),
                F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                "mean",
                F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                "min",
                F.col("edges")[0].alias("q25"),
                F.col("edges")[1].alias("q50"),
                F.col("edges")[2].alias("q75"),
                "max",
                F.lit(None).cast("bigint").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
            )
        )
    if text:
        cells = _long_form(df, text, as_double=False)
        freq = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
        per = freq.groupBy("column_name").agg(F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"))
        top = top_k_per_group(freq, ["column_name"], [F.col("freq").desc(), F.col("value").asc()], 1, "_r").select(
            "column_name", F.col("value").alias("top"), "freq"
        )
        names = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
        parts.append(
            names.join(per, "column_name", "left")
            .join(top, "column_name", "left")
            .select(
                "column_name",
                F.lit("text").alias("kind"),
                F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                F.coalesce("unique", F.lit(0).cast("bigint")).alias("unique"),
                "top",
                "freq",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(df: DataFrame, name: str) -> Column:
    return F.when(_missing(df, name), F.lit("N/A")).otherwise(F.col(name).cast("string"))


def profile_preview(df: DataFrame, key: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows by ``key`` then the other columns (ascending,
    nulls last), every value as text and missing values as 'N/A'."""
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in df.columns if c != key]
    top = df.orderBy(*order).limit(rows)
    numbered = top.withColumn("row", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row", *[_as_text(df, c).alias(c) for c in df.columns])


def money_columns(df: DataFrame) -> list[str]:
    """Numeric columns whose lower-cased name contains a money word."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and any(w in f.name.lower() for w in MONEY_WORDS)
    ]


def is_money_name(name: Column) -> Column:
    """Whether a column name contains a money word in any case."""
    return F.lower(name).rlike("|".join(MONEY_WORDS))


def profile_financial(df: DataFrame) -> DataFrame:
    """Total, mean, max and min of each money column with a value; empty
    when every total is 0."""
    cols = money_columns(df)
    spark = df.sparkSession
    schema = "column_name string, total double, mean double, max double, min double"
    if not cols:
        return spark.createDataFrame([], schema)
    cells = _long_form(df, cols, as_double=True)
    stats = cells.groupBy("column_name").agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean"), F.max("value").alias("max"), F.min("value").alias("min")
    )
    any_total = stats.agg(F.max(F.abs("total")).alias("_m"))
    return stats.crossJoin(any_total).where(F.col("_m") > 0).drop("_m")


def profile_text(df: DataFrame, columns: int = 3, top: int = 5) -> DataFrame:
    """For the first ``columns`` string columns: distinct count, mean length
    in code points (0 if all null) and the ``top`` most frequent values
    (ties to the smaller string)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)][:columns]
    schema = "column_name string, rank int, value string, count bigint, distinct_values bigint, mean_length double"
    if not names:
        return df.sparkSession.createDataFrame([], schema)
    cells = _long_form(df, names, as_double=False)
    freq = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    per = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        (F.sum(F.length("value") * F.col("count")) / F.sum("count")).alias("mean_length"),
    )
    best = top_k_per_group(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()], top)
    return best.join(per, "column_name").select(
        "column_name",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        "distinct_values",
        F.coalesce("mean_length", F.lit(0.0)).alias("mean_length"),
    )


# A decimal number as text: sign, digits with optional point and exponent,
# or inf / infinity / nan in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\z"
NON_FINITE_PATTERN = r"^[+-]?(?i:inf|infinity|nan)\z"


def profile_normalize(cells: DataFrame, column: Sequence[str] = ("file_id", "column_name")) -> DataFrame:
    """Per ``column`` of parsed upload cells: numeric when there
    is a value and every value parses as a number; infinities and NaN then
    count as null.  ``non_null`` counts values after that step."""
    v = F.col("value")
    flagged = cells.select(
        *column,
        v.isNotNull().alias("_present"),
        (v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias("_bad"),
        (v.isNotNull() & v.rlike(NON_FINITE_PATTERN)).alias("_nonfinite"),
    )
    agg = flagged.groupBy(*column).agg(
        F.count_if("_present").alias("_n"),
        F.count_if("_bad").alias("_bad"),
        F.count_if("_nonfinite").alias("_nf"),
    )
    numeric = (F.col("_n") > 0) & (F.col("_bad") == 0)
    return agg.select(
        *column,
        numeric.alias("is_numeric"),
        F.when(numeric, F.col("_n") - F.col("_nf")).otherwise(F.col("_n")).alias("non_null"),
    )
