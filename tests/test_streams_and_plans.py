"""Streams give the batch result; plans keep Python to the decoder and avoid pairwise joins."""

from table_folders import data_dir
from ruleweave.plans.enrichment_jobs import context
from ruleweave.plans.decision_job import decide


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_decision_plan_shape(spark):
    folder = data_dir("sf0.001")
    t, ctx = context(spark, folder)
    plan = decide(ctx, t.topic_messages)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ArrowEvalPython") == 2          # payload decoder + profile decoder
    assert "BatchEvalPython" not in plan               # no row-at-a-time Python
    assert "SortAggregate" not in plan


def test_large_store_path_gives_same_decisions(spark):
    folder = data_dir("sf0.001")
    t, ctx = context(spark, folder)
    small = sorted(map(tuple, decide(ctx, t.topic_messages).collect()), key=str)
    ctx.profile_rows = 10 ** 9      # too large to broadcast: hot keys split off, the rest shuffled
    hot = ctx.hot_keys(t.topic_messages)
    assert "User1" in hot           # the table's busiest customer
    decided = decide(ctx, t.topic_messages)
    assert sorted(map(tuple, decided.collect()), key=str) == small
    ctx.hot_keys = lambda *_: hot
    plan = decide(ctx, t.topic_messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2      # payloads are decoded once, profiles once
    assert plan.count("Relation [") == 2                                    # and each table is read once


def test_decider_transform_equals_decide(spark):
    from ruleweave.plans.decision_job import decider
    folder = data_dir("odd")
    t, ctx = context(spark, folder)
    a = sorted(map(tuple, t.topic_messages.transform(decider(ctx)).collect()), key=str)
    b = sorted(map(tuple, decide(ctx, t.topic_messages).collect()), key=str)
    assert a == b
