from datetime import datetime, timezone

from pyspark.sql import functions as F

from martkit.operators import audit
from martkit.contract import NUTRITION
from martkit.plans import history_reports, nutrition
from martkit.sources.reports import (
    mart_records,
    model_record,
    read_csv_report,
    redact_url,
    write_csv_report,
    write_run_metrics,
)


def test_redact_url():
    # Made-up connection strings.
    assert redact_url("jdbc:mysql://alice:secret@db:3306/mart?user=bob&password=pw&ssl=true") == \
        "jdbc:mysql://db:3306/mart"
    assert redact_url("jdbc:derby:memory:x;create=true;user=a;password=b") == \
        "jdbc:derby:"
    assert redact_url("jdbc:oracle:thin:me/secret@//db:1521/x") == "jdbc:oracle://db:1521/x"
    assert redact_url("jdbc:mysql://u:p/w@h/db") == "jdbc:mysql://h/db"
    assert redact_url("jdbc:mysql://address=(host=h)(user=a)(password=b)/db") == "jdbc:mysql:"
    assert redact_url("jdbc:postgresql://h/db?sslpassword=x") == "jdbc:postgresql://h/db"
    assert redact_url("jdbc:mysql://u:p?q@h/db") == "jdbc:mysql:"
    assert redact_url(None) is None


def test_mart_record_round_trip_keeps_quotes(spark, scratch_dir):
    at = datetime(2026, 7, 1, 12, 30, 5, tzinfo=timezone.utc)
    log = audit.refresh_log_row(spark, 'r"1\\x', 'src "q"', "mart\\t", 10, 7, at)
    path = f"{scratch_dir}/runs"
    write_run_metrics(mart_records(log), path, mode="overwrite")
    back = spark.read.schema(history_reports.MART_RECORD_SCHEMA).json(path).first()
    assert back.run_id == 'r"1\\x' and back.source_table == 'src "q"' and back.mart_table == "mart\\t"
    assert back.dropped_rows == 3 and back.created_at_utc == "2026-07-01T12:30:05Z"


def test_model_record_has_thirteen_fields_and_no_credentials(spark, scratch_dir):
    rec = model_record(spark, {"run_id": "r", "url": "jdbc:mysql://u:p@h/db", "k": 5,
                               "features": NUTRITION.feature_names})
    assert len(rec.columns) == 13
    path = f"{scratch_dir}/model_run"
    write_run_metrics(rec, path, mode="overwrite")
    text = "".join(spark.read.text(path).select(F.col("value")).toPandas()["value"])
    assert "u:p@" not in text and "jdbc:mysql://h/db" in text


def test_csv_report_single_file_replaces_old(spark, scratch_dir):
    import os

    folder = f"{scratch_dir}/report"
    old = spark.range(100).select(F.col("id").cast("int").alias("cluster_id"),
                                  F.lit(1).cast("bigint").alias("cluster_count"))
    write_csv_report(old.repartition(4), folder)
    new = spark.createDataFrame([(1, 5), (0, None)], "cluster_id int, cluster_count bigint")
    write_csv_report(new, folder, order_by=["cluster_id"])
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(folder, files[0])).read().splitlines()
    assert lines == ["cluster_id,cluster_count", "0,", "1,5"]
    back = read_csv_report(spark, folder, "cluster_id int, cluster_count bigint").collect()
    assert [(r.cluster_id, r.cluster_count) for r in back] == [(0, None), (1, 5)]


def test_lineage_time_within_job(spark, sf_small):
    start = datetime.now(timezone.utc)
    rows = nutrition.lineage_columns(spark, sf_small).select("source_table", "refreshed_at") \
        .distinct().collect()
    end = datetime.now(timezone.utc)
    assert len(rows) == 1 and rows[0].source_table == "typed_products"
    at = rows[0].refreshed_at.replace(tzinfo=timezone.utc)
    assert start <= at <= end


def test_refresh_audit_row(spark, sf_small):
    row = nutrition.refresh_audit(spark, sf_small).first()
    src = spark.read.parquet(f"{sf_small}/typed_products.parquet")
    assert row.run_id == "R1" and row.rows_in_source == src.count()
    assert row.rows_in_mart == nutrition.typed_mart(spark, sf_small).count()
    assert row.dropped_rows == row.rows_in_source - row.rows_in_mart


def test_attach_run_metadata(spark, sf_small):
    out = history_reports.attach_run_metadata(spark, sf_small)
    res = spark.read.parquet(f"{sf_small}/dm_kmeans_clusters.parquet")
    rows = out.collect()
    assert len(rows) == res.count()
    total = res.agg(F.sum("cluster_count")).first()[0]
    assert {r.rows_from_mart for r in rows} == {total} and {r.run_id for r in rows} == \
        {"20260101T000000Z-0000abcd"}
    assert len({r.created_at for r in rows}) == 1
    assert dict(out.dtypes)["k"] == "int" and dict(out.dtypes)["rows_for_training"] == "bigint"
