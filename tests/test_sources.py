from martkit.plans import history_reports
from martkit.sources.delimited import read_delimited, write_delimited

COLUMNS = "code string, product_name string, brands string, energy_kcal_100g string"


def test_delimited_round_trip_keeps_text(spark, scratch_dir):
    # Made-up product text: quotes, accents, no-break and edge spaces, long names.
    rows = [
        ("0001", 'Limonade 12" format', " Señorío ", "1,5"),
        ("0002", "Crème brûlée", "A, B", None),
        (None, "x" * 300, "   ", " 12 g "),
        ("0004", "tab-free 'single' \\ backslash", "Ünïcødé", "NaN"),
        ("0004", "tab-free 'single' \\ backslash", "Ünïcødé", "NaN"),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    path = f"{scratch_dir}/feed"
    write_delimited(df, path, single_file=True)
    back = read_delimited(spark, path)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_delimited_header_only_file(spark, scratch_dir):
    df = spark.createDataFrame([], COLUMNS)
    path = f"{scratch_dir}/empty"
    write_delimited(df, path, single_file=True)
    assert read_delimited(spark, f"{path}/*.csv").count() == 0


def test_verification_report_sections(spark, sf_small):
    rows = history_reports.verification_report(spark, sf_small).collect()
    sections = [r.section for r in rows]
    assert sections.count("latest_refresh") == 3 and sections.count("latest_cluster_row") == 10
    counts = {r.section: r.row_count for r in rows if r.section.endswith("_rows")}
    assert counts["source_rows"] == spark.read.parquet(f"{sf_small}/typed_products.parquet").count()
    assert counts["mart_rows"] <= counts["source_rows"]
    assert [r.position for r in rows if r.section == "latest_refresh"] == [1, 2, 3]


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    from martkit.session import shared_dir, work_dir

    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)
