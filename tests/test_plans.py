"""Plan shape: no Python evaluation, pruned and filtered scans, no single-task window over big input."""

from __future__ import annotations

from renewal_radar import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(Q.school_mart(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_activity_is_reduced_per_user_before_the_join(spark, sf001):
    plan = Q.login_rollup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    agg_on_user = plan.index("Aggregate [user_id")
    assert agg_on_user > join_at  # the per-user aggregate sits below (is input to) the join


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(Q.login_rollup(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,last_active:timestamp>" in plan
    assert "GreaterThan(school_id,0)" in plan
    assert "ReadSchema: struct<id:bigint,school_id:bigint,dummy:boolean>" in plan
    schools_plan = _plan(Q.clean_schools(spark, sf001))
    assert "Not(EqualTo(is_delete,true))" in schools_plan


def test_no_unpartitioned_window_over_whole_tables(spark, sf001):
    for df in (Q.school_mart(spark, sf001), Q.alerts(spark, sf001), Q.clean_schools(spark, sf001)):
        plan = _plan(df)
        assert "Window [" not in plan or "SinglePartition" not in plan
