"""Physical plans: scans read only the needed columns, per-project limits
are applied before the shuffle, and the default paths stay JVM-side."""

from estimark.config import ModelConfig
from estimark.operators.model import fit_project_models, score_ids, with_token_ids
from estimark.plans import evaluate as EV
from estimark.plans.inputs import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_n_is_limited_before_the_shuffle(spark, sf_small):
    inputs = Inputs.from_tables(spark, sf_small)
    plan = plan_text(EV.evaluated_lines(inputs, 100))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_evaluated_lines_scan_skips_descriptions(spark, sf_small):
    inputs = Inputs.from_tables(spark, sf_small)
    plan = plan_text(EV.evaluated_lines(inputs, 100))
    scans = [line for line in plan.splitlines() if "tracker_issues" in line or "ReadSchema" in line]
    assert scans and all("description" not in line for line in plan.splitlines() if "ReadSchema" in line)
    with_text = plan_text(EV.evaluated_lines(inputs, 100, with_description=True))
    assert any("description" in line for line in with_text.splitlines() if "ReadSchema" in line)


def test_default_scoring_has_no_python(spark, sf_small):
    inputs = Inputs.from_tables(spark, sf_small)
    cfg = ModelConfig()
    weights = fit_project_models(inputs.coerced, cfg)
    rows = with_token_ids(inputs.coerced, cfg).select("file_name", "line_no", "project", "ids")
    plan = plan_text(score_ids(rows, weights, ["file_name", "line_no"], cfg.vocab_size))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan
    assert "BroadcastHashJoin" in plan


def test_unlimited_ranking_uses_line_blocks(spark, sf_small):
    inputs = Inputs.from_tables(spark, sf_small)
    plan = plan_text(EV.evaluated_lines(inputs, None))
    assert "_block" in plan
    assert "WindowGroupLimit" not in plan
