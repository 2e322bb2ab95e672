"""Readers for the retail tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class RetailTables:
    """The raw inputs of one data set, read lazily."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        return cls(
            customers=read_table(spark, data_dir, "customers"),
            products=read_table(spark, data_dir, "products"),
            transactions=read_table(spark, data_dir, "transactions"),
        )
