"""Physical plan shape: filters reach the scan, shuffles are keyed for skew, no Python in the hot path."""

import re

import pytest

from editpulse.plans import records, reports, sessions, topics, watermarks
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

BATCH = [sessions.session_summary, sessions.session_summary_deduped, sessions.session_assignment,
         sessions.user_activity_totals, sessions.cross_channel_sessions, sessions.gap_sensitivity,
         records.edit_contents, records.latest_edit, records.contents_messages,
         reports.hot_titles_by_channel, reports.inter_edit_gap_histogram, reports.validate_edits,
         topics.summary_topic_ingest, watermarks.late_edits]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_contents_is_a_projection(spark):
    plan = plan_of(records.edit_contents(spark, data_dir("sf0.01")))
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_sessions_shuffle_by_cell_after_a_partial_aggregate(spark):
    plan = plan_of(sessions.session_summary(spark, data_dir("sf0.01")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # the plan prints top-down, so the last exchange is the first shuffle of the data
    first = exchanges[-1]
    assert "_cell" in first and "user" in first
    assert "partial_min" in plan and "partial_count" in plan
    assert "ReadSchema: struct<ts_ms:bigint,channel:string,user:string,byte_diff:int>" in plan


def test_sessions_of_all_gaps_are_counted_without_a_copy_of_the_cells_for_each_gap(spark):
    plan = plan_of(sessions.gap_sensitivity(spark, data_dir("sf0.01")))
    # rows are only multiplied after the last aggregate, which the plan prints further down
    assert plan.index("Generate") < plan.index("HashAggregate")
    assert len(re.findall(r"[-+ ]Window ", plan)) == 1


def test_prefix_maximum_gathers_only_the_per_chunk_table(spark):
    lines = plan_of(watermarks.late_edits(spark, data_dir("sf0.01"))).splitlines()
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers, "expected the carry over chunks"
    for i in gathers:
        assert "HashAggregate(keys=[_chunk" in lines[i + 1]


def test_assignment_join_is_keyed_by_cell_when_not_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = plan_of(sessions.session_assignment(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set(key, previous)
    join_side = plan.split("SortMergeJoin", 1)[1]
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", join_side)
    # both inputs of the join are hashed on user and cell, so one user's edits spread over cells
    assert sum("_cell" in e and "user" in e for e in exchanges) >= 2
