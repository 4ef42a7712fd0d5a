"""Chart plot rows: the JSON points agree with the chart points and the limits table."""

from __future__ import annotations

import json

from latchart.plans import charting, outputs
from latchart.plans.tables import read_table


def test_plot_rows_hold_every_point_with_phase_limits(spark, sf001):
    as_of = "2026-09-30"
    plots = charting.chart_plot_rows(spark, sf001, as_of=as_of).collect()
    points = {}
    for r in charting.xbar_chart_points(spark, sf001, as_of=as_of).collect():
        points.setdefault((r.chain_id, r.app_id, r.page_name, r.page_type), []).append(r)
    limits = {(r.chain_id, r.app_id, r.page_name, r.page_type, r.qcc_tp): r
              for r in charting.screen_xbar_limits(spark, sf001, as_of=as_of).collect()}
    assert len(plots) == len(limits)
    for p in plots:
        key = (p.chain_id, p.app_id, p.page_name, p.page_type)
        lim = limits[key + (p.qcc_tp,)]
        content = json.loads(p.plot_content)
        expected = sorted(points[key], key=lambda r: r.group_idx)
        assert [c["i"] for c in content] == list(range(len(expected)))
        for c, e in zip(content, expected):
            assert c["x"] == e.x
            assert (c["lcl"], c["cl"], c["ucl"]) == (lim.lcl, lim.cl, lim.ucl)
            if p.qcc_tp == "D":
                assert c["out"] == e.out
        assert p.use_tp == "X" and p.plot_nm and p.plot_file_nm.endswith(".json")


def test_pages_joined_in_order_hold_the_whole_chart(spark, sf0001):
    log = read_table(spark, sf0001, "page_loads")
    charts = {}
    for r in charting.plot_rows(log, "2026-09-30", page=7).orderBy("page_no").collect():
        page = json.loads(r.plot_content)
        assert [c["i"] // 7 for c in page] == [r.page_no] * len(page)
        charts.setdefault((r.chain_id, r.app_id, r.page_name, r.page_type, r.qcc_tp), []).extend(page)
    whole = charting.plot_rows(log, "2026-09-30").collect()
    assert whole and charts == {(r.chain_id, r.app_id, r.page_name, r.page_type, r.qcc_tp):
                                json.loads(r.plot_content) for r in whole}


def test_a_rerun_replaces_its_rows_in_the_output_tables(spark, sf0001, tmp_dir):
    for append in (outputs.append_xbar_limits, outputs.append_loading_stats, outputs.append_plot_pages):
        path = f"{tmp_dir}/{append.__name__}"
        append(spark, sf0001, "2026-08-31", table_path=path)
        rows = append(spark, sf0001, "2026-09-30", table_path=path)
        before, table = rows.count(), spark.read.parquet(path).count()
        assert 0 < before < table
        assert append(spark, sf0001, "2026-09-30", table_path=path).count() == before
        assert spark.read.parquet(path).count() == table
