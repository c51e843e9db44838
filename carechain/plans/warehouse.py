"""Keep the warehouse between runs: dimensions, supplier history and facts that grow with each landing day.

The facts are plain Parquet tables in folders by business date.  A load reads only landing days that are not in the load
log yet and rewrites only the dates that these touch.  It first stores what it is about to change.  A load that stops
after that is finished by the next one from what it stored; one that stops earlier has changed nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carechain.context import RunContext
from carechain.functions.dates import utc_midnight
from carechain.operators.dimensions import (
    SUPPLIER_COLUMNS,
    date_dimension,
    hospital_dimension,
    opened_versions,
    product_dimension,
    supplier_dimension,
    with_end_dates,
)
from carechain.operators.dedupe import keep_first
from carechain.operators.facts import (
    SHIPMENT_WATERMARK_FLOOR,
    inventory_batches,
    inventory_fact,
    landing_days,
    procurement_fact,
    shipment_batches,
    shipment_fact,
)
from carechain.operators.incremental import BATCH, admitted, complete_versions, exists, sync_columns
from carechain.operators.staging import stage_suppliers

LOG_COLUMNS = "fact_table string, landing_date date, staged_rows bigint, loaded_rows bigint, refused_rows bigint, \
inserted_rows bigint, replaced_rows bigint, target_rows bigint, latest_date date"
#: The date of the row that a changed row replaces: its folder changes too.
REPLACED = "_replaced_date"


@dataclass(frozen=True)
class Fact:
    """How a fact table is built from its feed, and the date that its watermark follows."""

    name: str
    feed: str
    batches: Callable[[DataFrame, RunContext], DataFrame]
    build: Callable[..., DataFrame]
    key: str
    date: str
    floor: dt.date | None = None


FACTS = (
    Fact("fact_inventory", "inventory", inventory_batches, inventory_fact, "inventory_id", "record_date"),
    Fact("fact_shipments", "shipments", shipment_batches, shipment_fact, "shipment_id", "ship_date", SHIPMENT_WATERMARK_FLOOR),
)


def read_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A kept fact.  Columns that came after a row was written are NULL in it."""
    fact = next(f for f in FACTS if f.name == name)
    newest = spark.read.parquet(f"{root}/pending/{name}/rows").drop(REPLACED)
    return spark.read.schema(newest.schema).parquet(f"{root}/{name}").where(F.col(fact.key).isNotNull()).select(*newest.columns)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """What each landing day did to the facts, one row per fact and landing day."""
    return spark.read.schema(f"{LOG_COLUMNS}, table string, until date").parquet(f"{root}/load_log").drop("table", "until")


def _log_folder(root: str, name: str, until: dt.date) -> str:
    return f"{root}/load_log/table={name}/until={until}"


def _write_by_date(rows: DataFrame, path: str, date: str) -> None:
    """Replace the dates that ``rows`` has, leaving all others alone; Spark cuts them into files by their size."""
    sized = rows.hint("rebalance", F.col(date))
    sized.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)


def _merge(spark: SparkSession, root: str, fact: Fact) -> None:
    """Bring the stored changes into the fact.  Doing it again, also after it stopped half-way, gives the same table."""
    changes = spark.read.parquet(f"{root}/pending/{fact.name}/rows")
    touched = changes.select(F.explode(F.array(fact.date, REPLACED)).alias("d")).where("d is not null").distinct()
    dates = [r["d"] for r in touched.collect()]  # bounded by the calendar
    rows = changes.drop(REPLACED)
    if dates and exists(spark, f"{root}/{fact.name}"):
        beside = read_fact(spark, root, fact.name).where(F.col(fact.date).isin(dates))
        rows = rows.unionByName(sync_columns(beside.join(changes.select(fact.key), fact.key, "left_anti"), rows))
        # A date whose last row moves away keeps an empty one, so that its folder is replaced as well.
        left = changes.where(F.col(REPLACED) != F.col(fact.date)).select(F.col(REPLACED).alias(fact.date)).distinct()
        rows = rows.unionByName(left, allowMissingColumns=True)
    _write_by_date(rows, f"{root}/{fact.name}", fact.date)
    log = spark.read.schema(LOG_COLUMNS).parquet(f"{root}/pending/{fact.name}/log")
    log.coalesce(1).write.mode("overwrite").parquet(_log_folder(root, fact.name, log.agg(F.max("landing_date")).first()[0]))


def load_fact(spark: SparkSession, fact: Fact, feed: DataFrame, dims: dict[str, DataFrame], root: str, ctx: RunContext,
              lookback_days: int = 0, before: dt.date | None = None) -> None:
    """Apply the landing days of ``feed`` that are not loaded yet, in order, to the kept fact.

    ``before`` leaves out that day and later ones, such as a day that is still landing.  The result is that of one load
    per day, whatever the number of days.
    """
    pending = f"{root}/pending/{fact.name}"
    state = None
    if exists(spark, f"{pending}/log/_SUCCESS"):
        state = spark.read.schema(LOG_COLUMNS).parquet(f"{pending}/log").orderBy(F.desc("landing_date")).first()
        if not exists(spark, f"{_log_folder(root, fact.name, state['landing_date'])}/_SUCCESS"):
            _merge(spark, root, fact)  # the load before this one stopped here
    if state:
        feed = feed.where(F.col("landed_at") >= utc_midnight(F.lit(state["landing_date"] + dt.timedelta(days=1))))
    if before:
        feed = feed.where(F.col("landed_at") < utc_midnight(F.lit(before)))
    days = sorted(r[0] for r in landing_days(feed).collect())  # bounded by the calendar
    if not days:
        return
    fact.batches(feed, ctx).write.mode("overwrite").parquet(f"{pending}/staged")
    staged = spark.read.parquet(f"{pending}/staged")
    held = read_fact(spark, root, fact.name).select(fact.key, fact.date) if state else None
    latest = state["latest_date"] if state else None
    taken, after = admitted(staged, days, [fact.key], fact.date, lookback_days, fact.floor, latest, held)

    known = taken.select(fact.key, BATCH).withColumn("n", F.row_number().over(Window.partitionBy(fact.key).orderBy(BATCH)))
    final = keep_first(taken, [fact.key], [F.col(BATCH).desc()])
    if held is None:
        replaced = final.select(fact.key).limit(0).withColumn(REPLACED, F.lit(None).cast("date"))
    else:
        replaced = held.join(final.select(fact.key), fact.key, "left_semi").withColumnRenamed(fact.date, REPLACED)
    rows = fact.build(final, dims["hospital"], dims["product"], dims["supplier"], ctx.load_time)
    rows.join(replaced, fact.key, "left").select(*rows.columns, REPLACED).write.mode("overwrite").parquet(f"{pending}/rows")

    old = spark.read.parquet(f"{pending}/rows").where(F.col(REPLACED).isNotNull()).select(fact.key, F.lit(True).alias("old"))
    new = F.count_if((F.col("n") == 1) & F.col("old").isNull())
    loaded = known.join(old, fact.key, "left").groupBy(BATCH).agg(F.count("*").alias("loaded"), new.alias("inserted"))
    landed = spark.createDataFrame(list(zip(days, after)), f"{BATCH} date, latest_date date")
    counts = landed.join(staged.groupBy(BATCH).agg(F.count("*").alias("staged")), BATCH, "left").join(loaded, BATCH, "left")
    counts = counts.fillna(0, ["staged", "loaded", "inserted"])
    held_before = F.lit(state["target_rows"] if state else 0)
    counts.select(
        F.lit(fact.name).alias("fact_table"),
        F.col(BATCH).alias("landing_date"),
        F.col("staged").alias("staged_rows"),
        F.col("loaded").alias("loaded_rows"),
        (F.col("staged") - F.col("loaded")).alias("refused_rows"),
        F.col("inserted").alias("inserted_rows"),
        (F.col("loaded") - F.col("inserted")).alias("replaced_rows"),
        (held_before + F.sum("inserted").over(Window.orderBy(BATCH))).alias("target_rows"),  # one row per landing day
        "latest_date",
    ).coalesce(1).write.mode("overwrite").parquet(f"{pending}/log")
    _merge(spark, root, fact)


def keep_supplier_history(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Add the versions that extracts not applied yet open, and return the whole history.

    Each call that finds new extracts adds one folder, named by the latest of them, with just these versions; a version's
    end is the start of the next one and is derived when the history is read.  A call that stopped is done again.
    """
    path = f"{root}/supplier_versions"
    done = complete_versions(spark, path, "until")
    kept = spark.read.parquet(*[f"{path}/until={day}" for day in done]) if done else None
    new = staged.where(F.col("extract_date") > F.lit(done[-1]).cast("date")) if done else staged
    until = new.agg(F.max("extract_date")).first()[0]
    if until:
        versions = opened_versions(new, kept).select(*SUPPLIER_COLUMNS, "extract_date")
        versions.write.mode("overwrite").parquet(f"{path}/until={until}")
        return keep_supplier_history(spark, staged, root)
    return with_end_dates(staged if kept is None else kept)


def load_warehouse(spark: SparkSession, feeds: dict[str, DataFrame], masters: dict[str, DataFrame], orders: DataFrame,
                   root: str, ctx: RunContext, lookback_days: int = 0, before: dt.date | None = None) -> DataFrame:
    """Bring all warehouse tables below ``root`` up to date and return the load log.

    ``feeds`` holds the raw inventory, shipments and suppliers, ``masters`` hospitals and products, and ``orders`` the
    staged purchase orders.  Dimensions and the procurement fact replace their previous build; supplier history and the
    other facts grow.
    """
    history = keep_supplier_history(spark, stage_suppliers(feeds["suppliers"]), root)
    tables = {
        "date": date_dimension(spark),
        "hospital": hospital_dimension(masters["hospitals"]),
        "product": product_dimension(masters["products"]),
        "supplier": supplier_dimension(history),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/dim_{name}")
    dims = {name: spark.read.parquet(f"{root}/dim_{name}") for name in tables}
    bought = procurement_fact(orders, dims["hospital"], dims["product"], dims["supplier"])
    bought.write.mode("overwrite").parquet(f"{root}/fact_procurement")
    for fact in FACTS:
        load_fact(spark, fact, feeds[fact.feed], dims, root, ctx, lookback_days, before)
    return read_log(spark, root)
