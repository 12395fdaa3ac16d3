"""Product reports, snapshot comparisons and resent actions against their expected-results SQL, plus their laws."""

from __future__ import annotations

import pytest
from storeroom.plans import products, snapshot_changes


def test_barcodes_are_checked_and_repaired(spark):
    texts = ["4006381333931", " 4006381333931 ", "006381333931", "4006381333932", "", "400638133393x", None, "4006381333931\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, barcode string")
    found = [r[0] for r in rows.orderBy("i").select(products.valid_barcode("barcode")).collect()]
    assert found == ["4006381333931"] * 3 + [None] * 5


def snapshot(spark, held: dict[str, list[str | None]]):
    rows = [(day, sale, None, "", None, "p", None, None, 0) for day, ids in held.items() for sale in ids]
    return spark.createDataFrame(rows, "run_date string, " + ", ".join(f"{c} string" for c in snapshot_changes.CONTENT[:-1]) + ", flag int")


def test_history_restores_every_run(spark):
    held = {"20240110": ["a", "a", "b", None], "20240112": ["b", None], "20240115": ["a", "b"]}
    periods = snapshot_changes.history(snapshot(spark, held)).cache()
    assert periods.where("cancelled_sale_id = 'a'").count() == 2  # gone and returned
    for day, ids in held.items():
        restored = [r.cancelled_sale_id for r in snapshot_changes.restore(periods, day).collect()]
        assert len(restored) == len(set(ids)) and set(restored) == set(ids)


def test_difference_counts_copies_and_is_empty_within_a_day(spark):
    days = snapshot(spark, {"1": ["a", "a", "a", None], "2": ["a", None, "b"]})
    found = {(r.cancelled_sale_id, r.change, r.copies) for r in snapshot_changes.day_diff(days, "1", "2").collect()}
    assert found == {("a", "removed", 2), ("b", "added", 1)}
    assert snapshot_changes.day_diff(days, "1", "1").count() == 0
