"""What must fail loudly, and what must survive a failure."""

import os

import pytest
from pyspark.sql import functions as F

from martkit.contract import NUTRITION
from martkit.functions.runs import new_run
from martkit.operators import audit, clustering
from martkit.operators.history import ConstraintViolation
from martkit.operators.utilisation import sample_csv_summary
from martkit.plans import nutrition
from martkit.plans.mart import refresh_mart
from martkit.sources.delimited import read_delimited
from martkit.sources.reports import mart_records
from martkit.sources.tables import ParquetStore, SchemaMismatchError

TEXT_SOURCE = ", ".join(f"{c} string" for c in NUTRITION.required)


def text_source(spark):
    """Made-up rows: one in order, one with text for a number, one too salty."""
    return spark.createDataFrame([("1", "Beans", "B", *["1.5"] * 6), ("2", "Peas", "B", "n/a", *["1"] * 5),
                                  ("3", "Brine", "B", *["2"] * 5, " 21 ")], TEXT_SOURCE)


def test_failed_overwrite_keeps_the_old_snapshot(spark, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    store.overwrite(spark.range(3), "t")
    before = store.read("t")
    with pytest.raises(Exception, match="stop here"):
        store.overwrite(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop here")))
                                              .otherwise(F.col("id")).cast("long").alias("id")), "t")
    assert store.read("t").count() == 3
    store.overwrite(spark.range(5), "t")
    assert (store.read("t").count(), before.count()) == (5, 3)


def test_append_refuses_other_types_and_columns(spark, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    store.append(spark.sql("select 1 as a, 'x' as b"), "t")
    for bad in ("select 'y' as a, 'x' as b", "select 1 as a, 'x' as b, 2 as c", "select 1L as a, 'x' as b"):
        with pytest.raises(SchemaMismatchError):
            store.append(spark.sql(bad), "t")
    store.append(spark.sql("select 'z' as b, 2 as a"), "t")
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "x"), (2, "z")]


def test_audits_agree_with_the_mart_on_text(spark, scratch_dir):
    source, store, run = text_source(spark), ParquetStore(spark, scratch_dir), new_run()
    result = refresh_mart(source, store, run, quarantine_table="rejected")
    log = audit.refresh_audit(source, NUTRITION, run.run_id, "s", "m", run.at).first()
    assert (result.rows_in_source, result.rows_in_mart) == (log.rows_in_source, log.rows_in_mart) == (3, 1)
    rejected = {r.product_code: (r.reason, r.salt_100g, r.energy_kcal_100g) for r in store.read("rejected").collect()}
    assert rejected == {"2": ("incomplete", "1", "n/a"), "3": ("out_of_range:salt_100g", " 21 ", "2")}


def test_log_rules_are_checked_before_any_write(spark, scratch_dir):
    store = ParquetStore(spark, scratch_dir)
    with pytest.raises(ConstraintViolation):
        refresh_mart(text_source(spark), store, new_run("r" * 81), mart_table="m", records_dir=f"{scratch_dir}/runs")
    assert not store.exists("m") and not os.path.exists(f"{scratch_dir}/runs")


def test_fit_that_reaches_its_cap_is_refused(spark):
    rows = spark.range(500).select(*[(F.rand(i) * 100).alias(f) for i, f in enumerate(NUTRITION.feature_names)])
    with pytest.raises(clustering.NotConvergedError):
        clustering.fit_clusters(rows, NUTRITION, k=5, max_iter=2)


def test_sampler_values_keep_their_digits(spark):
    # Made-up sampler lines.
    line = lambda app, used: ("t", app, "p", "driver", used, "1", "1", "1")
    lines = spark.createDataFrame([line("small", "0.0004"), line("large", "1e40"), line("plain", "2" + "0" * 40)],
                                  "timestamp string, app string, pod string, role string, cpu_millicores string, "
                                  "memory_mib string, cpu_alloc_millicores string, memory_alloc_mib string")
    out = {r.app: r.cpu_pct_avg for r in sample_csv_summary(lines).collect()}
    assert out["small"] == pytest.approx(0.04) and out["plain"] == pytest.approx(2e42)


def test_every_product_code_has_a_current_version(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/product_feed.parquet")
    codes = feed.where("code is not null").select(F.trim("code")).distinct().count()
    assert nutrition.latest_product_versions(spark, odd_dir).select("product_code").distinct().count() == codes


def test_files_with_other_headers_do_not_mix(spark, scratch_dir):
    for name, text in (("a", "code\tbrands\n1\tx\n"), ("b", "brands\tcode\ny\t2\n")):
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    with pytest.raises(Exception, match="header"):
        read_delimited(spark, scratch_dir).collect()


def test_record_time_is_utc_where_clocks_change(spark):
    log = spark.sql("select 'r' as run_id, 's' as source_table, 'm' as mart_table, 1L as rows_in_source, "
                    "1L as rows_in_mart, 0L as dropped_rows, timestamp'2026-03-08 02:30:00Z' as created_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert mart_records(log).first().created_at_utc == "2026-03-08T02:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
