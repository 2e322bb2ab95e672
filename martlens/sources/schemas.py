"""Declared schemas of the three retail tables and the upload folder.

Reading with a declared schema avoids an inference pass over the data and
keeps identifiers such as phone numbers as text (inference would turn
``0901234567`` into an integer and drop the leading zero).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("city", StringType()),
        StructField("registration_date", DateType()),
        StructField("preferred_category", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
        StructField("price", LongType()),
        StructField("description", StringType()),
        StructField("rating", DoubleType()),
        StructField("stock_quantity", IntegerType()),
        StructField("weight", DoubleType()),
        StructField("dimensions", StringType()),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("price", LongType()),
        StructField("total_amount", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("payment_method", StringType()),
        StructField("shipping_cost", LongType()),
        StructField("discount_amount", LongType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

UPLOADED_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "uploaded_files": UPLOADED_FILES,
}
