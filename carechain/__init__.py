"""carechain: supply-chain analytics for hospital networks on Apache Spark.

The library turns raw inventory, shipment, procurement and supplier feeds into
validated, deduplicated tables, quarantines bad rows, keeps a star schema with
incremental loads and supplier history, runs declarative data-quality rules and
computes operational KPIs and dashboard reports.

Every operator takes and returns Spark DataFrames (or Columns) and stays lazy;
only the jobs in ``carechain.plans`` run actions and write output.
"""

from carechain.context import RunContext, prepare_session, work_dir

__all__ = ["RunContext", "prepare_session", "work_dir"]
