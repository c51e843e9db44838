"""Run parameters and session preparation shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """The clock and labels of one job run.

    ``run_date`` names the output folders of the run, ``job_name`` labels the rows
    it writes, ``as_of`` is the run time used by freshness checks and
    ``load_ts`` the load time stamped on curated rows.  All times are UTC and
    naive.  The clock is the real one unless passed in, which makes reruns reproducible.
    """

    run_date: str = "2025-01-01"
    job_name: str = "carechain-daily"
    as_of: datetime = field(default_factory=utc_now)
    load_ts: datetime | None = None

    @property
    def load_time(self) -> datetime:
        return self.load_ts or self.as_of

    def for_job(self, job_name: str) -> "RunContext":
        return RunContext(self.run_date, job_name, self.as_of, self.load_ts)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs rely on.

    Business dates and landing days are UTC, so the session time zone is UTC.
    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder for state and lineage cuts under the cluster's checkpoint dir.

    The shared folder is read from ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a private temporary folder; a cluster
    session without it is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="carechain-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    leaf = name or "run"
    path = f"{base}/carechain/{leaf}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
