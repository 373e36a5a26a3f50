"""Physical-plan properties that matter at scale."""

from housegap.plans import analysis
from housegap.sources import permit_text
from housegap.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_without_python_workers(spark, sf001):
    plan = _plan(analysis.annual_metrics(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_wage_scan_pushes_level_filter_and_prunes_columns(spark, sf001):
    plan = _plan(analysis.wage_series(spark, sf001).detail)
    assert "EqualTo(agglvl_code,40)" in plan
    assert "industry_code" not in plan and "fetched_at" not in plan


def test_report_parsing_is_map_only(spark, sf001):
    files = read_table(spark, sf001, "permit_report_files")
    plan = _plan(permit_text.typed_records(permit_text.text_records(files)))
    assert "Exchange" not in plan
    assert plan.count("decode(content") == 1
