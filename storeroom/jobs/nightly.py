"""The night's jobs over catalog tables, with a ledger of what each read and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeroom.jobs.defaults import AS_OF, RUN_DATE
from storeroom.jobs.index import customer_index_upsert
from storeroom.jobs.readiness import missing_inputs
from storeroom.jobs.snapshots import SNAPSHOT_TABLE, run_snapshot
from storeroom.jobs.studies import migrate_studies
from storeroom.plans.studies import STUDY_ALIASES
from storeroom.session import shared_folder
from storeroom.sources.tables import read_table


def nightly_run(
    spark: SparkSession, source: str, target: str, run_date: str = RUN_DATE, as_of: str = AS_OF, needs_inputs: bool = False
) -> DataFrame:
    """Run the snapshot, index and study jobs over database ``source`` and publish into database ``target``.

    Each job publishes only when it is complete, so one that fails leaves its
    names as they were.  Returns (job, role, table_name, rows): the rows of
    every table read, and those a new session finds under every published name.
    With ``needs_inputs`` it refuses to start if an input got no rows for the run date.
    """
    if needs_inputs and (missing := missing_inputs(spark, source, run_date)):
        raise RuntimeError(f"no rows arrived for {run_date} in {', '.join(missing)}")
    location = f"{shared_folder(spark)}/storeroom/tables/{target}/{SNAPSHOT_TABLE}"
    run_snapshot(spark, source, f"{target}.{SNAPSHOT_TABLE}", location, run_date)
    customer_index_upsert(spark, source, f"{target}.customer_index", run_date, as_of)
    migrate_studies(spark, source, [f"{target}.{alias}" for alias in STUDY_ALIASES])
    jobs = {
        "cancelled_orders_snapshot": (("stage_sales", "stage_products"), (SNAPSHOT_TABLE,)),
        "customer_index_upsert": (("work_orders", "work_customers", "index_documents"), ("customer_index",)),
        "studies_migration": (("studies",), STUDY_ALIASES),
    }
    later = spark.newSession()
    ledger = []
    for job, (tables, names) in jobs.items():
        ledger += [(job, "read", table, read_table(spark, source, table).count()) for table in tables]
        for name in names:
            found = later.table(f"{target}.{name}")
            found = found.where(F.col("run_date") == run_date) if name == SNAPSHOT_TABLE else found
            ledger.append((job, "published", name, found.count()))
    return spark.createDataFrame(ledger, "job string, role string, table_name string, rows bigint")
