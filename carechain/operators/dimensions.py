"""Dimensions of the star schema and the type 2 supplier history.

The supplier history is defined by applying monthly master extracts one at a
time.  ``supplier_history`` computes the same result for any number of extracts
in one pass: per supplier, an extract opens a version exactly when its tracked
values differ from those of the previous extract that carried the supplier,
because an open version always holds the tracked values of the last extract
that saw it.  ``opened_versions`` goes on from versions kept by
earlier runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carechain.functions.codes import md5_key, std_upper
from carechain.functions.dates import date_key, utc_midnight
from carechain.operators.dedupe import keep_first

TRACKED_SUPPLIER_COLUMNS = ["reliability_tier", "reliability_score", "is_active", "contact_email"]
SUPPLIER_COLUMNS = [
    "supplier_id", "supplier_name", "supplier_type", "country", "state", "city", "contact_email",
    "contract_start_dt", "contract_end_dt", "payment_terms", "preferred_flag", "reliability_tier",
    "reliability_score", "is_active",
]
HOSPITAL_COLUMNS = [
    "hospital_key", "hospital_id", "hospital_name", "hospital_type", "region", "country", "state",
    "city", "bed_count", "is_active",
]
PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_name", "category", "subcategory", "unit_of_measure",
    "is_critical", "dosage_form", "manufacturer",
]

CALENDAR_START = date(2006, 1, 1)
CALENDAR_END = date(2030, 12, 31)


# ----------------------------------------------------------------------------- date

def date_dimension(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; Sunday is day 0 of the week."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        (F.dayofweek(d) - 1).cast("smallint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def calendar_key(day: Column | str, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """The ``date_key`` a left lookup into ``date_dimension`` would return.

    The calendar is dense, so the lookup is a range check and needs no join.
    """
    c = F.col(day) if isinstance(day, str) else day
    return F.when(c.between(F.lit(start), F.lit(end)), date_key(c))


# ----------------------------------------------------------------------------- hospital, product

def hospital_dimension(feed: DataFrame) -> DataFrame:
    """One current row per hospital: latest update, then most beds, then name."""
    rows = feed.select(
        std_upper("hospital_id").alias("hospital_id"),
        std_upper("hospital_name").alias("hospital_name"),
        std_upper("hospital_type").alias("hospital_type"),
        std_upper("region").alias("region"),
        std_upper("country").alias("country"),
        std_upper("state").alias("state"),
        std_upper("city").alias("city"),
        "bed_count",
        "is_active",
        "updated_at",
    ).where(F.col("hospital_id").isNotNull())
    order = [
        F.col("updated_at").desc_nulls_last(),
        F.col("bed_count").desc_nulls_last(),
        F.col("hospital_name").asc_nulls_last(),
        F.col("is_active").desc_nulls_last(),
        F.col("hospital_type").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
    ]
    current = keep_first(rows, ["hospital_id"], order)
    return current.withColumn("hospital_key", F.md5("hospital_id")).select(*HOSPITAL_COLUMNS)


def product_dimension(feed: DataFrame) -> DataFrame:
    """One current row per product: latest update, then smallest name."""
    rows = feed.select(
        std_upper("product_id").alias("product_id"),
        std_upper("product_name").alias("product_name"),
        std_upper("category").alias("category"),
        std_upper("subcategory").alias("subcategory"),
        std_upper("unit_of_measure").alias("unit_of_measure"),
        "is_critical",
        std_upper("dosage_form").alias("dosage_form"),
        std_upper("manufacturer").alias("manufacturer"),
        "updated_at",
    ).where(F.col("product_id").isNotNull())
    order = [
        F.col("updated_at").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("is_critical").desc_nulls_last(),
        F.col("manufacturer").asc_nulls_last(),
    ]
    current = keep_first(rows, ["product_id"], order)
    return current.withColumn("product_key", F.md5("product_id")).select(*PRODUCT_COLUMNS)


def product_by_name(dim_product: DataFrame) -> DataFrame:
    """One product per name, the smallest ``product_id``, so a lookup by name never adds rows."""
    named = dim_product.where(F.col("product_name").isNotNull())
    return keep_first(named, ["product_name"], [F.col("product_id").asc()]).select("product_name", "product_key")


# ----------------------------------------------------------------------------- supplier history

def _extract_choice() -> list[Column]:
    return [
        F.col("reliability_score").desc_nulls_last(),
        F.col("reliability_tier").desc_nulls_last(),
        F.col("is_active").desc_nulls_last(),
        F.col("contact_email").desc_nulls_last(),
        F.col("supplier_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("payment_terms").asc_nulls_last(),
        F.col("supplier_type").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ]


def one_row_per_supplier(staged: DataFrame) -> DataFrame:
    """Per extract and supplier, the row with the greatest score, then tier, active flag, e-mail."""
    return keep_first(staged, ["supplier_id", "extract_date"], _extract_choice())


def _tracked() -> Column:
    return F.struct(*[F.col(c) for c in TRACKED_SUPPLIER_COLUMNS])


def opened_versions(staged: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Rows of the staged extracts that open a version, as if applied in ``extract_date`` order.

    A supplier's first row does, and each one whose tier, score, active flag or e-mail (NULL equal to NULL) differs from
    the extract before that had the supplier.  Other changes and absent suppliers open nothing.  ``kept`` holds the
    versions of earlier extracts.
    """
    rows = one_row_per_supplier(staged).select(*SUPPLIER_COLUMNS, "extract_date", F.lit(True).alias("_new"))
    if kept is not None:
        last = keep_first(kept, ["supplier_id"], [F.col("extract_date").desc()])
        rows = rows.unionByName(last.select(*SUPPLIER_COLUMNS, "extract_date", F.lit(False).alias("_new")))
    w = Window.partitionBy("supplier_id").orderBy("extract_date")
    same = (F.row_number().over(w) > 1) & _tracked().eqNullSafe(F.lag(_tracked()).over(w))
    return rows.withColumn("_opens", ~same).where("_opens and _new").drop("_opens", "_new")


def with_end_dates(versions: DataFrame) -> DataFrame:
    """Versions valid from 00:00 UTC of the extract that opened them until the next one of the supplier opens."""
    w = Window.partitionBy("supplier_id").orderBy("valid_from")
    starts = versions.withColumn("valid_from", utc_midnight("extract_date"))
    return starts.withColumn("valid_to", F.lead("valid_from").over(w)).select(*SUPPLIER_COLUMNS, "valid_from", "valid_to")


def supplier_history(staged: DataFrame) -> DataFrame:
    """Type 2 history of staged supplier extracts: one shuffle on ``supplier_id`` serves both steps."""
    return with_end_dates(opened_versions(staged))


def supplier_dimension(history: DataFrame) -> DataFrame:
    """One row per supplier version with a hashed key, effective dates and a current flag."""
    start_text = F.date_format(F.to_utc_timestamp("valid_from", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    return history.select(
        md5_key(F.col("supplier_id"), start_text).alias("supplier_key"),
        *SUPPLIER_COLUMNS,
        F.col("valid_from").alias("effective_start_dt"),
        F.col("valid_to").alias("effective_end_dt"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def current_suppliers(dim_supplier: DataFrame) -> DataFrame:
    return dim_supplier.where(F.col("is_current")).select("supplier_id", "supplier_key")


def active_hospitals(dim_hospital: DataFrame) -> DataFrame:
    return dim_hospital.where(F.col("is_active")).select("hospital_id", "hospital_key")
