"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.generic,)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def parse_json_lines(text):
    """Each newline-terminated line of the text parsed as JSON."""
    if text is None:
        return None
    assert text.endswith("\n"), "every line ends in a newline"
    return tuple(_norm(json.loads(line)) for line in text.split("\n")[:-1])


def assert_same_rows(df, con, sql, json_columns=(), json_lines_columns=()):
    """Rows of the Spark DataFrame equal the rows of the SQL, in any order.

    ``json_columns`` compare as parsed JSON; ``json_lines_columns`` hold
    newline-terminated JSON lines and compare line by line, parsed.
    """
    cols = df.columns
    left = spark_rows(df, cols)
    right = duck_rows(con, sql, cols)
    if json_columns or json_lines_columns:
        plain = {cols.index(c) for c in json_columns}
        lines = {cols.index(c) for c in json_lines_columns}

        def parse_value(i, x):
            if x is None:
                return None
            if i in plain:
                return _norm(json.loads(x))
            if i in lines:
                return parse_json_lines(x)
            return x

        def parse(rows):
            return [tuple(parse_value(i, x) for i, x in enumerate(r)) for r in rows]

        left, right = parse(left), parse(right)
    lc, rc = Counter(left), Counter(right)
    missing = list((rc - lc).elements())[:5]
    extra = list((lc - rc).elements())[:5]
    assert not missing and not extra, f"rows differ: {len(left)} vs {len(right)}\nonly in SQL: {missing}\nonly in Spark: {extra}"
    return len(left)
