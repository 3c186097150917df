"""Column names, Spark schemas and keys of the feed's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the CSV drops and exports, in file order.
CSV_HEADER = (
    "Customer ID",
    "Name",
    "Surname",
    "Gender",
    "Birthdate",
    "Transaction Amount",
    "Date",
    "Merchant Name",
    "Category",
)

# Raw fields in snake case, in the same order as CSV_HEADER.
RAW_FIELDS = (
    "customer_id",
    "name",
    "surname",
    "gender",
    "birthdate",
    "transaction_amount",
    "date",
    "merchant_name",
    "category",
)

HEADER_TO_RAW = dict(zip(CSV_HEADER, RAW_FIELDS))

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# Keyed landing table: the CSV loaded by position with light typing.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("surname", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("birthdate", T.StringType(), True),
        T.StructField("transaction_amount", T.DoubleType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("merchant_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
    ]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

# Clean table, also the field list of the JSON message payload.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType(), True),
        T.StructField("FullName", T.StringType(), True),
        T.StructField("Gender", T.StringType(), True),
        T.StructField("Transaction_Amount", T.DoubleType(), True),
        T.StructField("Birthdate", T.DateType(), True),
        T.StructField("Date", T.DateType(), True),
        T.StructField("Merchant_Name", T.StringType(), True),
        T.StructField("Category", T.StringType(), True),
        T.StructField("processing_date", T.DateType(), True),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Serving table: the clean columns under lower-case names.
SERVING_SCHEMA = T.StructType(
    [T.StructField(f.name.lower(), f.dataType, True) for f in CLEAN_SCHEMA.fields]
)
SERVING_COLUMNS = tuple(f.name for f in SERVING_SCHEMA.fields)

# Records of a topic, as Spark's Kafka source presents them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

# Composite key of the landing and serving tables.
TXN_KEY = ("customer_id", "date")
