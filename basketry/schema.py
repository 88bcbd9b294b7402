"""Explicit schemas of the relations the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw columns of an invoice line, in export order.
RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

MONEY = T.DecimalType(38, 4)
PRICE = T.DecimalType(18, 4)

RAW_SALES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

SALES = T.StructType(RAW_SALES.fields + [T.StructField("total_price", MONEY)])

SALES_COLUMNS = RAW_COLUMNS + ["total_price"]

CSV_DROPS = T.StructType(
    [
        T.StructField("drop_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.FloatType()),
    ]
)

ITEM_FACTORS = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.FloatType()),
    ]
)

# Trained models are returned as one long table of both sides.
FACTOR_TABLE = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
        T.StructField("bias", T.FloatType()),
    ]
)

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# Written recommendation table: ids as text, rank as bigint.
RECOMMENDATION_TABLE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.LongType()),
    ]
)
