"""Raw feed schemas and readers.

Feeds arrive as header CSV files (inventory, shipments with a fixed column
order; procurement with inferred types and free-form headers) or as Parquet
tables that already carry typed columns plus ``landed_at``, the UTC time a row
reached the raw zone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("quantity_on_hand", T.IntegerType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("safety_stock", T.IntegerType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("last_restocked_date", T.StringType()),
        T.StructField("record_date", T.StringType()),
    ]
)

_SHIPMENT_COLUMNS = [
    ("id", T.StringType()),
    ("project_code", T.StringType()),
    ("pq_number", T.StringType()),
    ("po_so_number", T.StringType()),
    ("asn_dn_number", T.StringType()),
    ("country", T.StringType()),
    ("managed_by", T.StringType()),
    ("fulfill_via", T.StringType()),
    ("vendor_inco_term", T.StringType()),
    ("shipment_mode", T.StringType()),
    ("pq_first_sent_to_client_date", T.StringType()),
    ("po_sent_to_vendor_date", T.StringType()),
    ("scheduled_delivery_date", T.StringType()),
    ("delivered_to_client_date", T.StringType()),
    ("delivery_recorded_date", T.StringType()),
    ("product_group", T.StringType()),
    ("sub_classification", T.StringType()),
    ("vendor", T.StringType()),
    ("item_description", T.StringType()),
    ("molecule_test_type", T.StringType()),
    ("brand", T.StringType()),
    ("dosage", T.StringType()),
    ("dosage_form", T.StringType()),
    ("unit_of_measure_per_pack", T.IntegerType()),
    ("line_item_quantity", T.IntegerType()),
    ("line_item_value", T.DoubleType()),
    ("pack_price", T.DoubleType()),
    ("unit_price", T.DoubleType()),
    ("manufacturing_site", T.StringType()),
    ("first_line_designation", T.StringType()),
    ("weight_kilograms", T.DoubleType()),
    ("freight_cost_usd", T.DoubleType()),
    ("line_item_insurance_usd", T.DoubleType()),
]
SHIPMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _SHIPMENT_COLUMNS])

PROCUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_date_dateorders", T.StringType()),
        T.StructField("shipping_date_dateorders", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_item_total", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_profit_per_order", T.DoubleType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("days_for_shipping_real", T.IntegerType()),
        T.StructField("days_for_shipment_scheduled", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
    ]
)

FEED_TABLES = {
    "inventory": "inventory_feed",
    "shipments": "shipment_feed",
    "procurement": "procurement_feed",
    "suppliers": "supplier_feed",
    "hospitals": "hospital_feed",
    "products": "product_feed",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(base_dir, name))


#: Texts may hold commas, line breaks and doubled quotes, and keep their padding.  An empty field is NULL.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "emptyValue": ""}


def _without_empty_texts(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else c for c, kind in df.dtypes])


def _with_landing_time(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_modification_time").alias("landed_at"))


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV whose columns are found by their normalised headings, in any order, plus ``landed_at``.

    Only the header line is read ahead.  Declared columns get their type, a field that does not fit it becomes NULL, and a
    column that the files lack is NULL throughout; undeclared ones are texts.
    """
    found = [normalize_header(c) for c in spark.read.options(**CSV_OPTIONS).csv(path).columns]
    types = {f.name: f.dataType for f in schema.fields}
    in_files = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in found])
    df = _with_landing_time(spark.read.schema(in_files).options(**CSV_OPTIONS).csv(path))
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in types.items() if c not in found})
    return _without_empty_texts(df.select(*types, *[c for c in df.columns if c not in types]))


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType, landed: bool = True) -> DataFrame:
    """Header CSV bound to a fixed schema by position; malformed numbers become NULL.

    With ``landed``, each row gets ``landed_at``: the modification time of the
    file it came from, which is when the file reached the raw zone.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if landed and "landed_at" not in schema.fieldNames():
        df = _with_landing_time(df)
    return _without_empty_texts(df)


def normalize_header(name: str) -> str:
    """``Order Date (DateOrders)`` becomes ``order_date_dateorders``."""
    n = name.strip().lower().replace(" ", "_").replace("/", "_")
    return re.sub(r"[()]", "", n)


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def read_inferred_csv(spark: SparkSession, path: str, landed: bool = True) -> DataFrame:
    """Header CSV with inferred types and normalised column names, plus ``landed_at`` as above."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", True).csv(path)
    df = normalize_headers(raw)
    if landed and "landed_at" not in df.columns:
        df = df.select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
    return df
