"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from martkit.contract import NUTRITION
from martkit.operators import utilisation as util
from martkit.plans import history_reports, nutrition


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_bounds_reach_the_scan(spark, sf_small):
    text = plan_text(nutrition.typed_mart(spark, sf_small))
    assert "LessThanOrEqual(energy_kcal_100g,1000.0)" in text
    assert "LessThanOrEqual(salt_100g,20.0)" in text


def test_feed_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(nutrition.brand_nutrition_summary(spark, sf_small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "ingredients_text" not in read_schema and "brands" in read_schema
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_counter_rate_has_no_sort_aggregate_and_no_python(spark, sf_small):
    df = util.counter_rate(spark.read.parquet(f"{sf_small}/pod_readings.parquet"))
    text = plan_text(df)
    assert "SortAggregate" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_newest_run_is_a_one_row_broadcast(spark, sf_small):
    text = plan_text(history_reports.latest_run_clusters(spark, sf_small))
    assert "BroadcastExchange" in text and "SortMergeJoin" not in text


def test_no_python_udf_in_batch_jobs(spark, sf_small):
    for df in (nutrition.loaded_feed(spark, sf_small), nutrition.feed_parse_failures(spark, sf_small),
               util.utilisation_report(spark.read.parquet(f"{sf_small}/pod_readings.parquet"))):
        text = plan_text(df)
        assert "EvalPython" not in text
    assert NUTRITION.feature_names[0] == "energy_kcal_100g"
