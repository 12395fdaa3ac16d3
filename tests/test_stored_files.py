"""Listing real folders, and retention planned and carried out on them."""

from __future__ import annotations

import datetime as dt
import os
import sys

from storeroom import cli
from storeroom.sources.files import list_folders

OLD = dt.datetime(2024, 1, 2, 12, tzinfo=dt.UTC).timestamp()
NAMES = ["_a.csv", ".b.csv", "c d%20é.csv", "empty.csv", "new.csv", "other.txt"]


def folders(tmp_path):
    landing, backup = tmp_path / "land", tmp_path / "back"
    for folder in (landing / "sub", backup / "20200101", backup / "misc"):
        folder.mkdir(parents=True)
    for name in NAMES:
        (landing / name).write_text("" if name == "empty.csv" else name)
        if name != "new.csv":
            os.utime(landing / name, (OLD, OLD))
    (landing / "sub" / "deep.csv").write_text("deep")
    return landing, backup


def test_every_file_and_folder_is_listed_as_it_is(spark, tmp_path):
    landing, backup = folders(tmp_path)
    flat = {r.path: r for r in list_folders(spark, [str(landing), str(backup)]).collect()}
    assert set(flat) == {str(landing / n) for n in [*NAMES, "sub"]} | {str(backup / n) for n in ("20200101", "misc")}
    assert flat[str(landing / "empty.csv")].size_bytes == 0 and flat[str(landing / "sub")].size_bytes is None
    assert flat[str(landing / "_a.csv")].modified_at.timestamp() == OLD
    deep = {r.path for r in list_folders(spark, [str(landing)], recursive=True).collect()}
    assert deep == {str(landing / n) for n in [*NAMES, "sub", "sub/deep.csv"]}


def test_the_command_line_archives_and_purges_stored_files(spark, tmp_path, monkeypatch, capsys):
    landing, backup = folders(tmp_path)
    (tmp_path / "made_up_storage.py").write_text("import os\n\ndef delete(path):\n    os.rmdir(path)\n")
    monkeypatch.setattr(sys, "path", [str(tmp_path), *sys.path])
    spark.sparkContext.addPyFile(str(tmp_path / "made_up_storage.py"))
    cli.main([
        "retention", "--landing", str(landing), "--backup-root", str(backup), "--as-of", "2024-02-01", "--apply",
        "--remover", "made_up_storage:delete",
    ])
    assert "moved" in capsys.readouterr().out
    assert sorted(os.listdir(landing)) == ["new.csv", "other.txt", "sub"]
    assert sorted(os.listdir(backup)) == ["20240102", "misc"]
    assert sorted(os.listdir(backup / "20240102")) == sorted(n for n in NAMES if n not in ("new.csv", "other.txt"))
