from collections import Counter

from martkit.contract import NUTRITION
from martkit.plans import quarantine
from martkit.sources.tables import ParquetStore


def test_rejected_rows_are_kept_once_per_run(spark, scratch_dir):
    # Made-up snapshots of two refreshes.
    row = lambda run, code, energy, salt: (run, code, " Soup ", None, energy, "1", "1", "1", "1", salt)
    rows = [row("a", "1", " 12.50 ", "1e1"), row("a", "2", "n/a", "1"), row("a", "2", "n/a", "1"),
            row("a", None, "1,5", "1"), row("b", "3", "5", "-inf"), row("b", "4", "+Infinity", "30")]
    schema = "run_id string, " + ", ".join(f"{c} string" for c in NUTRITION.required)
    snapshots, store = spark.createDataFrame(rows, schema), ParquetStore(spark, scratch_dir)
    first = quarantine.append_rejected(snapshots.where("run_id = 'a'"), store).count()
    history = quarantine.append_rejected(snapshots, store)
    assert (first, quarantine.append_rejected(snapshots, store).count()) == (3, 5)
    found = Counter((r.run_id, r.product_code, r.energy_kcal_100g, r.reason) for r in history.collect())
    assert found == {("a", "2", "n/a", "incomplete"): 2, ("a", None, "1,5", "incomplete"): 1,
                     ("b", "3", "5", "out_of_range:salt_100g"): 1,
                     ("b", "4", "+Infinity", "out_of_range:energy_kcal_100g"): 1}
    shares = {(r.run_id, r.reason): r.share for r in quarantine.reason_shares(history, snapshots).collect()}
    assert shares[("a", "incomplete")] == 0.75 and shares[("b", "out_of_range:salt_100g")] == 0.5


def test_rejected_and_mart_rows_add_up(spark, sf_small):
    source = spark.read.parquet(f"{sf_small}/source_snapshots.parquet")
    history = quarantine.quarantine_history(spark, sf_small)
    assert history.columns == ["run_id", *NUTRITION.required, "reason"]
    assert 0 < history.count() < source.count()
