"""Plan shape: no Python in the hot path, no cartesian products, broadcast dimension joins, pruned scans."""

import pytest

from faultline.operators.cascade import CascadeConfig, diagnose_partials, tick_partials
from faultline.operators.correlate import correlate_rows
from faultline.plans.batch import LogTables, tick_span
from faultline.session import checkpointed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    return LogTables.read(spark, f"{data_dir}/sf0.001")


def test_correlation_plan(logs):
    plan = plan_text(correlate_rows(logs.publish, logs.relay, logs.servers))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan  # the inventory is broadcast after its size check


def test_correlation_range_join_is_only_the_version_lookup(logs):
    plan = plan_text(correlate_rows(logs.publish, logs.relay, logs.servers))
    # the one non-equi join looks up the inventory version in force (one row per version)
    assert plan.count("BroadcastNestedLoopJoin") == 1 and "from_tick" in plan


def test_cascade_plan(spark, logs, scratch):
    partials = tick_partials(correlate_rows(logs.publish, logs.relay, logs.servers))
    partials.write.parquet(f"{scratch}/partials")
    stored = spark.read.parquet(f"{scratch}/partials")
    lo, hi = tick_span(stored)
    plan = plan_text(diagnose_partials(stored, CascadeConfig(), lo, hi, checkpointed))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # the window rows are materialized once; nothing re-shuffles them by device afterwards
    assert plan.count("hashpartitioning(peer_id") <= 1


def test_decode_scan_prunes_columns(logs):
    from faultline.operators.traffic import relay_return_codes

    plan = plan_text(relay_return_codes(logs.relay))
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]
