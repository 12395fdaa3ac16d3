"""Study migration plans against their expected-results SQL, plus the alias switch."""

from __future__ import annotations

import datetime as dt

import pytest

from storeroom.functions.mappings import Field, cast_failure_counts, conform, keyword_twin
from storeroom.jobs import studies as jobs
from storeroom.plans import studies as plan
from storeroom.plans import studies_sql as ref
from storeroom.sources.catalog import point_view
from tests.compare import assert_same_rows

CASES = [
    (jobs.studies_conform, ref.STUDIES_CONFORM_SQL),
    (jobs.studies_migration, ref.STUDIES_MIGRATION_SQL),
    (jobs.studies_reindex, ref.STUDIES_REINDEX_SQL),
    (jobs.studies_cast_failures, ref.STUDIES_CAST_FAILURES_SQL),
    (jobs.studies_keyword_overflow, ref.STUDIES_KEYWORD_OVERFLOW_SQL),
    (jobs.studies_alias_switch, ref.STUDIES_ALIAS_SWITCH_SQL),
    (jobs.mapping_cast_failures, ref.MAPPING_CAST_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck, sql) > 0


def test_quantity_rules(spark):
    rows = [("a", " 42 "), ("b", "1.9"), ("c", "x"), ("d", "-7"), ("e", "99999999999999999999"), ("f", None), ("g", "+5")]
    df = spark.createDataFrame(rows, "doc_id string, quantity string").selectExpr(
        "doc_id", "quantity", "CAST(NULL AS STRING) AS name", "CAST(NULL AS STRING) AS updated_on",
        "CAST(NULL AS STRING) AS legacy_code", "CAST(NULL AS ARRAY<STRING>) AS tags",
    )
    got = {r.doc_id: (r.quantity, r.cast_failed) for r in plan.conform(df).collect()}
    assert got == {
        "a": (42, False), "b": (None, True), "c": (None, True), "d": (-7, False),
        "e": (None, True), "f": (None, False), "g": (None, True),
    }


def test_keyword_limit_is_256_characters(spark):
    df = spark.createDataFrame([("a", "x" * 256), ("b", "y" * 257), ("c", None)], "doc_id string, name string")
    got = {r.doc_id: r.k for r in df.select("doc_id", keyword_twin("name", plan.KEYWORD_IGNORE_ABOVE).alias("k")).collect()}
    assert got == {"a": "x" * 256, "b": None, "c": None}


def test_aliases_move_only_after_checks_pass(spark, tmp_path):
    good = spark.createDataFrame(
        [("s1", "n", "1", "20240101", None, [])], "doc_id string, name string, quantity string, updated_on string, legacy_code string, tags array<string>"
    )
    source = str(tmp_path / "source")
    good.write.parquet(source)
    aliases = ("t_studies", "t_studies_back_office")
    audit = plan.migrate(spark, spark.read.parquet(source), source, str(tmp_path / "v2"), aliases)
    assert audit.switched and spark.table("t_studies").columns == [
        "doc_id", "name", "name_keyword", "quantity", "updated_on", "updated_on_keyword"
    ]
    bad = good.union(spark.createDataFrame([("s2", "m", "x", None, None, [])], good.schema))
    bad_source = str(tmp_path / "bad")
    bad.write.parquet(bad_source)
    audit = plan.migrate(spark, spark.read.parquet(bad_source), bad_source, str(tmp_path / "v3"), aliases)
    assert not audit.switched and audit.failed_casts == {"quantity": 1}
    report = {r.check: (r.value, r.passed) for r in spark.read.parquet(str(tmp_path / "v3_audit")).collect()}
    assert report == {"source_rows": (2, True), "new_rows": (2, True), "failed_casts.quantity": (1, False)}
    assert spark.table("t_studies").count() == 1  # still the version shown before


def test_a_mapping_types_any_table(spark):
    rows = spark.createDataFrame(
        [(1, "true ", "20240115", "12", "x" * 5), (2, "yes", "20240230", "1.5", "ab"), (3, None, None, None, None)],
        "id int, enabled string, day string, n string, name string",
    )
    mapping = [Field("enabled", "boolean"), Field("day", "date"), Field("n", "long"), Field("name", keyword=4)]
    found = conform(rows, mapping)
    assert found.columns == ["id", "enabled", "day", "n", "name", "name_keyword", "failed_casts"]
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, True, dt.date(2024, 1, 15), 12, "x" * 5, None, []),
        (2, None, None, None, "ab", "ab", ["enabled", "day", "n"]),
        (3, None, None, None, None, None, []),
    ]
    counts = {r.field: (r.given, r.failed) for r in cast_failure_counts(rows, mapping).collect()}
    assert counts == {"enabled": (2, 1), "day": (2, 1), "n": (2, 1), "name": (2, 0)}
    with pytest.raises(ValueError, match="no columns"):
        conform(rows, [Field("other")])


def test_aliases_always_show_the_same_version(spark, tmp_path, monkeypatch):
    schema = "doc_id string, name string, quantity string, updated_on string, legacy_code string, tags array<string>"
    source = f"{tmp_path}/source"
    spark.createDataFrame([("s1", "n", "1", "20240101", None, [])], schema).write.parquet(source)
    aliases = ("pair_studies", "pair_back_office")
    point_view(spark, aliases[0], source)  # an alias from before there was a pointer
    moved = []

    def stopped(session, view, *rest):
        moved.append(view)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(plan, "point_view", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            plan.migrate(spark, spark.read.parquet(source), source, f"{tmp_path}/v2", aliases)
    assert moved == ["pair_studies_current"]  # one statement moves both
    old = [spark.table(alias).columns for alias in aliases]
    assert old[0] == old[1] and "legacy_code" in old[0]
    plan.migrate(spark, spark.read.parquet(source), source, f"{tmp_path}/v3", aliases)
    new = [spark.newSession().table(alias).columns for alias in aliases]
    assert new[0] == new[1] and "name_keyword" in new[0]
