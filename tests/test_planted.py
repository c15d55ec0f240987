"""k-means on planted groups: product rows derived from `part` fall into five
groups whose features differ by far more than their spread. The whole job
(load with an awkward raw column name, mart refresh, k-means k=5 seed 42)
must recover the groups exactly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.contract import NUTRITION, Contract, Feature
from martkit.operators import clustering as cl
from martkit.operators.columns import load_projection
from martkit.plans.mart import build_mart

# The raw feed names energy 'energy-kcal_100g'; the planted group travels
# along as a key column.
RAW_CONTRACT = Contract(
    keys=("planted",),
    text=NUTRITION.text,
    features=(Feature("energy_kcal_100g", 0.0, 1000.0, "energy-kcal_100g"),
              *NUTRITION.features[1:]),
    model_text=NUTRITION.model_text,
    text_sources=NUTRITION.text_sources,
)


def tenths(t, k):
    """t tenths written as floor(t/10), a separator, t % 10; the separator is
    a decimal comma for even keys."""
    sep = F.when(k % 2 == 0, F.lit(",")).otherwise(F.lit("."))
    return F.concat((t / 10).cast("bigint").cast("string"), sep, (t % 10).cast("string"))


def planted_feed(part):
    # Made-up product rows: values are a rule of the part key, with a few
    # deliberately unusable or out-of-range values.
    k = F.col("p_partkey")
    g = k % 5

    def feature(t, *overrides):
        expr = None
        for cond, value in overrides:
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        return expr.otherwise(tenths(t, k)) if expr is not None else tenths(t, k)

    return part.select(
        F.lpad(k.cast("string"), 8, "0").alias("code"),
        F.concat(F.lit(" "), "p_name", F.lit(" ")).alias("product_name"),
        F.concat(F.lit(" "), "p_brand", F.lit(" ")).alias("brands"),
        feature(500 + 1500 * g + (k * 37) % 301, (k % 31 == 0, None)).alias("energy-kcal_100g"),
        feature(20 + 150 * ((g * 2) % 5) + (k * 11) % 41, (k % 37 == 0, "n/a")).alias("fat_100g"),
        feature(100 + 150 * ((g * 3) % 5) + (k * 13) % 43, (k % 41 == 0, "-1"))
        .alias("carbohydrates_100g"),
        feature(10 + 100 * ((g * 4) % 5) + (k * 17) % 47, (k % 43 == 0, "NaN")).alias("sugars_100g"),
        feature(30 + 60 * ((g + 2) % 5) + (k * 19) % 23, (k % 47 == 0, "1,234.5"))
        .alias("proteins_100g"),
        feature(1 + 30 * ((g + 3) % 5) + (k * 7) % 11, (k % 53 == 0, "25,0"),
                ((k % 59 == 0) & (g == 1), "20")).alias("salt_100g"),
        g.alias("planted"),
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_kmeans_recovers_planted_groups(spark, sf_small, partitions):
    part = spark.read.parquet(f"{sf_small}/part.parquet").repartition(partitions)
    feed = planted_feed(part)
    typed = load_projection(feed, RAW_CONTRACT)
    assert typed.count() == 200
    typed_contract = Contract(keys=("planted",), text=NUTRITION.text, features=NUTRITION.features)
    mart = build_mart(typed, typed_contract, "product_nutrition")
    assert mart.count() == 173
    model = cl.fit_clusters(mart, NUTRITION, k=5, seed=42)
    assigned = cl.assign_clusters(model, mart)
    pairs = assigned.groupBy("cluster_id").agg(
        F.count_distinct("planted").alias("groups"), F.min("planted").alias("g"),
        F.count(F.lit(1)).alias("n"), F.avg("energy_kcal_100g").alias("e")).collect()
    assert all(r.groups == 1 for r in pairs)
    by_energy = sorted(pairs, key=lambda r: r.e)
    assert [r.g for r in by_energy] == [0, 1, 2, 3, 4]
    assert [r.n for r in by_energy] == [37, 33, 35, 34, 34]
    assert cl.silhouette(assigned) == pytest.approx(0.993380, abs=5e-7)
    assert np.isfinite(cl.scaler_stats(model, NUTRITION).stds).all()
