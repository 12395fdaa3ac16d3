"""Approximate profiles checked against exact answers within their error bounds."""

from __future__ import annotations

import bisect

from storeroom.jobs import profiles as jobs


def test_distinct_clients_within_five_percent(spark, sf_dir, duck):
    exact = dict(duck.execute("""
        SELECT strftime(loaded_at, '%Y%m'), count(DISTINCT client_id) FROM stage_sales
        WHERE type_code IN ('OP05', 'OP06', 'OP08') AND client_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.month: r.clients for r in jobs.approx_distinct_cancelling_clients(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    assert close >= 0.95 * len(exact)


def test_heavy_products(spark, sf_dir, duck):
    n = duck.execute("SELECT count(*) FROM stage_products").fetchone()[0]
    exact = dict(duck.execute("SELECT product_id, count(*) FROM stage_products GROUP BY 1").fetchall())
    got = {r.product_id: r.est_rows for r in jobs.approx_top_products(spark, sf_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(v - exact[p]) <= 0.05 * exact[p] for p, v in got.items())


def _rank_ok(values, q, estimate, n):
    values = sorted(values)
    lo, hi = bisect.bisect_left(values, estimate), bisect.bisect_right(values, estimate)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_lag_quantiles_rank_error(spark, sf_dir, duck):
    rows = duck.execute("""
        SELECT type_code,
               (epoch_us(loaded_at) - epoch_us(CAST(try_strptime(sale_date, '%d.%m.%Y') AS DATE)::TIMESTAMP)) / 3600000000.0
        FROM stage_sales WHERE regexp_full_match(sale_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
          AND try_strptime(sale_date, '%d.%m.%Y') IS NOT NULL""").fetchall()
    groups = {}
    for code, lag in rows:
        groups.setdefault(code, []).append(lag)
    got = jobs.approx_load_lag_quantiles(spark, sf_dir).collect()
    assert {r.type_code for r in got} == set(groups)
    for r in got:
        values = groups[r.type_code]
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, est, len(values))


def test_file_size_quantiles_rank_error(spark, sf_dir, duck):
    rows = duck.execute("""
        SELECT lower(regexp_extract(string_split(path, '/')[-1], '\\.([^.]*)$', 1)), size_bytes
        FROM (SELECT DISTINCT * FROM landing_files)""").fetchall()
    groups = {}
    for ext, size in rows:
        groups.setdefault(ext, []).append(float(size))
    got = jobs.approx_file_size_quantiles(spark, sf_dir).collect()
    assert {r.extension for r in got} == set(groups)
    for r in got:
        values = groups[r.extension]
        assert r.files == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, est, len(values))
