"""Physical plans keep the properties that matter at scale: pruned scans, pushed filters, no pair joins."""

import contextlib
import io

import pytest

from churnforge.generate import catalog
from churnforge.plans import feature_jobs, monitoring_jobs, report_jobs, store_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_schemas(text: str, table: str) -> list[str]:
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.startswith("Location:") and f"{table}.parquet" in line:
            for follow in lines[i:i + 4]:
                if follow.startswith("ReadSchema:"):
                    found.append(follow)
    return found


def test_features_read_only_needed_purchase_columns(spark, data_root):
    text = plan_text(feature_jobs.customer_features(spark, f"{data_root}/sf0.01"))
    schemas = scan_schemas(text, "purchases")
    assert schemas
    for s in schemas:
        assert "customer_id" in s and "amount" in s and "transaction_date" in s
    assert any("channel" not in s and "num_items" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(transaction_id)]" in text


def test_time_window_filters_reach_the_scan(spark, data_root):
    text = plan_text(monitoring_jobs.model_performance_7d(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(request_ts" in text


JOBS = [
    feature_jobs.customer_features, feature_jobs.churn_risk_score, report_jobs.transaction_profile,
    report_jobs.raw_data_quality_report, report_jobs.basket_totals, report_jobs.feature_freshness,
    monitoring_jobs.endpoint_health, monitoring_jobs.hourly_latency, monitoring_jobs.roc_auc,
    store_jobs.point_in_time_lookup, store_jobs.training_set, store_jobs.stratified_split,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_producing_joins(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_basket_lines_are_never_broadcast(spark):
    """They are many times the customers whose size Spark takes for theirs, too many for one machine."""
    lines = spark.range(10).selectExpr("id", "id / 10.0D AS u")
    spans = spark.createDataFrame([(1, 5.0, 0.0, 0.25, 0, 1), (2, 9.0, 0.25, 1.0, 0, 1)],
                                  "product_id long, base_price double, _lo double, _hi double, _bucket int, _B int")
    picked = catalog.pick_products(lines, spans, "u")
    assert "Broadcast" not in plan_text(picked)
    assert sorted(r["product_id"] for r in picked.collect()) == [1] * 3 + [2] * 7
