"""Declared schemas of the source extracts and readers that enforce them.

Every reader passes the declared schema to ``spark.read`` so that Spark does not infer
types, and so that a file with a drifted type fails at read time instead of producing a
silently different sum. Columns are nullable, so quality checks can see bad rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": T.DecimalType(18, 2),
    "price": T.DecimalType(10, 2),
    "fraction": T.DecimalType(4, 2),
}


def _schema(columns: str) -> T.StructType:
    """Build a schema from ``"name type, name type"``; money is decimal(18,2),
    price decimal(10,2) and fraction decimal(4,2)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Declared column order and types of the six source extracts.
SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        "row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, "
        "customer_id string, customer_name string, segment string, country string, city string, "
        "state string, postal_code string, region string, product_id string, category string, "
        "sub_category string, product_name string, sales money, quantity int, "
        "discount fraction, profit money"
    ),
    "order_returns": _schema("returned string, order_id string"),
    "region_managers": _schema("person string, region string"),
    "invoice_lines": _schema(
        "line_id bigint, invoice_no string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, unit_price price, customer_id string, country string"
    ),
    "merchant_accounts": _schema(
        "merchant_id string, merchant_name string, mcc string, category string, city string, "
        "onboarded_on date"
    ),
    "merchant_txns": _schema(
        "txn_id bigint, merchant_id string, txn_ts timestamp_ntz, posted_ts timestamp_ntz, "
        "txn_category string, card_type string, amount money, interchange_fee money"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns of an invoice line other than its feed position; equal values here mean a repeat.
INVOICE_CONTENT = [f.name for f in SCHEMAS["invoice_lines"].fields if f.name != "line_id"]
# Columns of an order line other than its extract line number.
ORDER_CONTENT = [f.name for f in SCHEMAS["order_lines"].fields if f.name != "row_id"]


# Extracts found to have every declared column, by application id and path.
_complete: set[tuple[str, str]] = set()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source extract with its declared schema. A declared column that the files
    lack raises ``ValueError``; Spark alone would fill it with nulls. The files' own columns
    are looked up once per extract and application."""
    path = table_path(data_dir, name)
    extract = (spark.sparkContext.applicationId, path)
    if extract not in _complete:
        missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
        _complete.add(extract)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
