"""Physical plans: no Python UDFs, no shuffle when scoring, pushed-down scans."""

from leadlens.operators import models
from leadlens.plans import reports
from leadlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udf(spark, sf001):
    for job in (reports.conversion_by_source, reports.dashboard_kpis, reports.rep_performance, reports.build_scored_view):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scoring_rows_needs_no_shuffle(spark, sf001):
    leads = tables.leads(spark, sf001)
    enc = models.fit_encoding(leads)
    plan = _plan(enc.features(leads))
    assert "Exchange" not in plan


def test_projection_is_pruned_at_the_scan(spark, sf001):
    plan = _plan(reports.conversion_by_source(spark, sf001))
    assert "ReadSchema: struct<converted:bigint,lead_source:string>" in plan or "ReadSchema: struct<lead_source:string,converted:bigint>" in plan


def test_score_merge_combines_map_side(spark, sf001):
    from leadlens.operators import scores

    plan = _plan(scores.merge_latest_scores(tables.lead_scores(spark, sf001)))
    assert "partial_max" in plan


def test_split_never_gathers_rows_in_one_partition(spark, sf001):
    from leadlens.operators import sampling

    plan = _plan(sampling.stratified_split(tables.leads(spark, sf001)))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
