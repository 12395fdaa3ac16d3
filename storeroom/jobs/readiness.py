"""Entry points that look at the daily inputs before the nightly jobs start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.plans import readiness as plan
from storeroom.sources.tables import read_table


def input_readiness(spark: SparkSession, data_dir: str, first_day: str = "20240108", last_day: str = "20240131") -> DataFrame:
    """Whether each input's daily load arrived in its usual volume."""
    return plan.input_readiness({name: read_table(spark, data_dir, name) for name in plan.ARRIVAL_DAY}, first_day, last_day)


def missing_inputs(spark: SparkSession, data_dir: str, day: str) -> list[str]:
    """The tables that got no rows for ``day``."""
    judged = input_readiness(spark, data_dir, day, day)
    return sorted(r[0] for r in judged.where("state = 'missing'").select("table_name").collect())
