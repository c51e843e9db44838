"""Writers for curated tables, per-run folders, audit rows and quality logs.

Curated tables are partitioned by a date and a code.  Before writing, rows are
range-partitioned on these plus the business key: every task then writes few
files, and a partition value holding a third of the rows is split over many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def folder_column(code: str) -> str:
    """Name of the folder level for a text column, which the files keep as well."""
    return f"{code}_folder"


def write_curated(df: DataFrame, path: str, by: tuple[str, str], key: str, observation: Observation | None = None) -> str:
    """Replace the table at ``path``, in folders by day and code; ``by`` names the date and the text column.

    ``key`` is the business key.  ``observation``, when given, counts the written rows.
    """
    day, code = by
    folders = [day, folder_column(code)]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.withColumn(folders[1], F.col(code)).repartitionByRange(tasks, *folders, key)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path)
    return path


def run_folder(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def write_run(df: DataFrame, root: str, run_date: str) -> str:
    """Replace the ``run_date=`` folder of one run, also when ``df`` is empty."""
    path = run_folder(root, run_date)
    df.drop("run_date").write.mode("overwrite").parquet(path)
    return path


def append_run(df: DataFrame, root: str, run_date: str) -> str:
    """Append rows under the ``run_date=`` folder (audit rows accumulate across reruns)."""
    path = run_folder(root, run_date)
    df.drop("run_date").coalesce(1).write.mode("append").parquet(path)
    return path


def write_quality_log(results: DataFrame, root: str) -> str:
    """Replace the ``entity=/run_date=`` partitions that ``results`` holds, leaving others alone."""
    (
        results.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entity", "run_date")
        .parquet(root)
    )
    return root
