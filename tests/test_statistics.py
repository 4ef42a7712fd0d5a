"""Statistics whose answers are approximate or engine-formatted, checked by tolerance."""

from __future__ import annotations

import duckdb
from latchart.plans import statistics


def exact_rank_window(values, p):
    """Ranks (1-based, ties either way) of the exact quantile and of every value."""
    values = sorted(values)
    n = len(values)
    need = p * n
    exact = next(v for i, v in enumerate(values, start=1) if i >= need)
    return values, exact


def rank_range(values, v):
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def test_global_summary_quartiles_within_rank_error(spark, sf001):
    row = statistics.describe_log_global(spark, sf001).first().asDict()
    for col in ("total_time", "loading_time", "rendering_time"):
        vals = [r[0] for r in duckdb.sql(
            f"SELECT {col} FROM '{sf001}/page_loads.parquet' "
            f"WHERE {col} IS NOT NULL AND NOT isnan({col})").fetchall()]
        assert row[f"cnt_{col}"] == len(vals)
        for label, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            s, exact = exact_rank_window(vals, p)
            got = row[f"{label}_{col}"]
            e_lo, e_hi = rank_range(s, exact)
            g_lo, g_hi = rank_range(s, got)
            assert g_hi >= g_lo, "quartile must be an observed value"
            assert min(abs(g_lo - e_hi), abs(g_hi - e_lo), 0 if g_lo <= e_hi and e_lo <= g_hi else 10**9) \
                <= len(vals) / 10000 + 1


def test_approx_screen_quartiles_within_one_percent(spark, sf001):
    got = statistics.approx_screen_quartiles(spark, sf001).collect()
    clean = ("access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL AND "
             "page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL AND "
             "loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL AND "
             "user_ip IS NOT NULL AND browser_type IS NOT NULL AND NOT isnan(total_time) AND "
             "NOT isnan(loading_time) AND NOT isnan(rendering_time)")
    series = {}
    for *k, v in duckdb.sql(f"SELECT chain_id, app_id, page_name, page_type, loading_time "
                            f"FROM '{sf001}/page_loads.parquet' WHERE {clean}").fetchall():
        series.setdefault(tuple(k), []).append(v)
    assert len(got) == len(series)
    for r in got:
        vals = sorted(series[(r.chain_id, r.app_id, r.page_name, r.page_type)])
        assert r.cnt == len(vals)
        for p, v in ((0.25, r.q1_v), (0.5, r.medi_v), (0.75, r.q3_v)):
            _, exact = exact_rank_window(vals, p)
            e_lo, e_hi = rank_range(vals, exact)
            g_lo, g_hi = rank_range(vals, v)
            gap = 0 if g_lo <= e_hi and e_lo <= g_hi else min(abs(g_lo - e_hi), abs(g_hi - e_lo))
            assert gap <= 0.01 * len(vals) + 1


def test_approx_distinct_users_close_to_exact(spark, sf001):
    got = statistics.approx_distinct_users_by_screen(spark, sf001).collect()
    exact = {tuple(r[:4]): r[4:] for r in duckdb.sql(
        f"SELECT chain_id, app_id, page_name, page_type, count(*), count(DISTINCT user_id), "
        f"count(DISTINCT user_ip) FROM '{sf001}/page_loads.parquet' WHERE access_time IS NOT NULL "
        "AND chain_id IS NOT NULL AND app_id IS NOT NULL AND page_name IS NOT NULL AND page_type "
        "IS NOT NULL AND total_time IS NOT NULL AND loading_time IS NOT NULL AND rendering_time IS "
        "NOT NULL AND user_id IS NOT NULL AND user_ip IS NOT NULL AND browser_type IS NOT NULL AND "
        "NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time) "
        "GROUP BY ALL").fetchall()}
    close = total = 0
    for r in got:
        rows, users, ips = exact[(r.chain_id, r.app_id, r.page_name, r.page_type)]
        assert r.rows == rows and r.users >= 1 and r.ips >= 1
        for est, true in ((r.users, users), (r.ips, ips)):
            total += 1
            close += abs(est - true) <= 0.1 * true
    assert close >= 0.95 * total


def test_profile_matches_direct_counts(spark, odd_dir):
    prof = {r.column_name: r for r in statistics.profile_page_loads(spark, odd_dir).collect()}
    path = f"{odd_dir}/page_loads.parquet"
    assert list(prof) == ["access_time", "chain_id", "app_id", "page_name", "page_type",
                          "total_time", "loading_time", "rendering_time", "user_id", "user_ip",
                          "browser_type", "received_at"]
    for name, r in prof.items():
        is_double = r.data_type == "double"
        nans = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0"
        rng = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if is_double else name
        rows, nulls, nan_count, distinct, lo, hi = duckdb.sql(
            f"SELECT count(*), count(*) - count({name}), {nans}, count(DISTINCT {name}), "
            f"min({rng}), max({rng}) FROM '{path}'").fetchall()[0]
        assert (r.rows, r.nulls, r.nans, r.distinct_values) == (rows, nulls, nan_count, distinct)
        if is_double:
            assert float(r.min_value) == lo and float(r.max_value) == hi
        elif r.data_type == "string":
            assert (r.min_value, r.max_value) == (lo, hi)
        else:
            assert r.min_value.startswith(str(lo)[:19]) and r.max_value.startswith(str(hi)[:19])
