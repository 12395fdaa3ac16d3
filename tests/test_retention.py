"""Retention plans against their expected-results SQL, and applying a plan to real files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storeroom.jobs import retention as jobs
from storeroom.plans import retention as plan
from storeroom.plans import retention_sql as ref
from tests.compare import assert_same_rows

CASES = [
    (jobs.landing_csv_files, ref.LANDING_CSV_FILES_SQL),
    (jobs.archive_plan, ref.ARCHIVE_PLAN_SQL),
    (jobs.backup_folders_needed, ref.BACKUP_FOLDERS_NEEDED_SQL),
    (jobs.purge_plan, ref.PURGE_PLAN_SQL),
    (jobs.purge_schedule, ref.PURGE_SCHEDULE_SQL),
    (jobs.retention_run, ref.RETENTION_RUN_SQL),
    (jobs.run_day_keys, ref.RUN_DAY_KEYS_SQL),
    (jobs.landing_volume_daily, ref.LANDING_VOLUME_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck, sql) > 0


def test_business_day_boundary(spark):
    from storeroom.functions.dates import day_key

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 16, 2, 59, 59),), (dt.datetime(2024, 1, 16, 3, 0, 0),)], "ts timestamp"
    )
    assert [r.d for r in df.select(day_key("ts").alias("d")).collect()] == ["20240115", "20240116"]


def test_cutoff_day_is_never_touched(spark):
    listing = spark.createDataFrame(
        [
            ("/l/a.csv", dt.datetime(2024, 1, 22, 3, 0, 0), 1),   # business day 2024-01-22: the cutoff day, kept
            ("/l/b.csv", dt.datetime(2024, 1, 22, 2, 59, 59), 2),  # business day 2024-01-21: archived
            ("/l/c.CSV", dt.datetime(2023, 1, 1), 3),
        ],
        "path string, modified_at timestamp, size_bytes bigint",
    )
    got = [tuple(r) for r in plan.archive_plan(listing, "2024-02-01", 10, "/b").collect()]
    assert got == [("/l/b.csv", "20240121", "/b/20240121")]


def _remover(root):
    def remove(path):
        # Deletes only inside the test's own temporary folder.
        import shutil
        from pathlib import Path

        target = Path(path)
        assert str(target).startswith(root)
        if target.is_dir():
            shutil.rmtree(target)
        else:
            target.unlink()

    return remove


def _setup(tmp_path):
    landing, backup = tmp_path / "landing", tmp_path / "backup"
    landing.mkdir()
    old = backup / "20230101"
    old.mkdir(parents=True)
    (old / "x.csv").write_text("x")
    for name in ("a.csv", "b.csv"):
        (landing / name).write_text(name)
    return landing, backup, old


def _plan(spark, landing, backup, old):
    return spark.createDataFrame(
        [
            (str(landing / "a.csv"), "archive", str(backup / "20240110")),
            (str(landing / "b.csv"), "archive", str(backup / "20240111")),
            (str(old), "purge", None),
        ],
        "path string, action string, target string",
    )


def test_apply_moves_and_purges_real_files(spark, tmp_path):
    landing, backup, old = _setup(tmp_path)
    plan_df = _plan(spark, landing, backup, old)
    remover = _remover(str(tmp_path))
    log = {r.path: r.status for r in plan.apply_plan(plan_df, str(tmp_path / "status1"), remover).collect()}
    assert log == {str(landing / "a.csv"): "moved", str(landing / "b.csv"): "moved", str(old): "deleted"}
    assert (backup / "20240110" / "a.csv").read_text() == "a.csv" and not old.exists()
    assert not (landing / "a.csv").exists()
    again = {r.path: r.status for r in plan.apply_plan(plan_df, str(tmp_path / "status2"), remover).collect()}
    assert set(again.values()) == {"already_moved", "already_deleted"}
    missing = spark.createDataFrame([(str(landing / "zz.csv"), "archive", str(backup / "d"))], plan_df.schema)
    with pytest.raises(RuntimeError):
        plan.apply_plan(missing, str(tmp_path / "status3"), remover)


def test_without_a_remover_expired_folders_stay(spark, tmp_path):
    landing, backup, old = _setup(tmp_path)
    plan_df = _plan(spark, landing, backup, old)
    log = {r.path: r.status for r in plan.apply_plan(plan_df, str(tmp_path / "status"), None).collect()}
    assert log == {str(landing / "a.csv"): "moved", str(landing / "b.csv"): "moved", str(old): "left_in_place"}
    assert old.exists() and sorted(os.listdir(backup)) == ["20230101", "20240110", "20240111"]


def test_a_taken_name_is_a_failure(spark, tmp_path):
    landing, backup, old = _setup(tmp_path)
    (backup / "20240110").mkdir()
    (backup / "20240110" / "a.csv").write_text("other")
    with pytest.raises(RuntimeError, match="has a file of that name"):
        plan.apply_plan(_plan(spark, landing, backup, old), str(tmp_path / "status"))
    assert (landing / "a.csv").read_text() == "a.csv"
    assert (backup / "20240110" / "a.csv").read_text() == "other"


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_day_keys_do_not_depend_on_the_session_zone(spark, zone):
    from storeroom.functions.dates import day_key, month_key

    df = spark.createDataFrame([(1705373999,), (1705374000,)], "s long").selectExpr("timestamp_seconds(s) AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [(r.d, r.m) for r in df.select(day_key("ts").alias("d"), month_key("ts").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2024-01-16 02:59:59 UTC and 03:00:00 UTC fall on either side of midnight at UTC-03:00.
    assert got == [("20240115", "202401"), ("20240116", "202401")]
