"""Column contracts: which raw columns a mart takes, what they are called and
which values are valid.

A contract is a plain frozen value. Every operator takes one, so column names
and bounds are parameters rather than literals spread through the code; the
nutrition contract below is the default preset and `Contract(...)` builds any
other (see `plans.nutrition.LINEITEM` for an order-line contract).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feature:
    """A numeric column with its closed valid range.

    `source` is the raw column it is loaded from; it defaults to `name`.
    """

    name: str
    low: float
    high: float
    source: str | None = None

    @property
    def raw(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Contract:
    """Shape of one mart.

    text: target text columns, trimmed of U+0020 spaces.
    features: numeric columns in model order, each with its range.
    keys: columns copied through unchanged (not trimmed, not parsed).
    model_text: text columns that travel with the training rows.
    text_sources: raw name per text column where it differs from the target.
    """

    text: tuple[str, ...]
    features: tuple[Feature, ...]
    keys: tuple[str, ...] = ()
    model_text: tuple[str, ...] = ()
    text_sources: tuple[tuple[str, str], ...] = field(default=())

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    def text_source(self, name: str) -> str:
        return dict(self.text_sources).get(name, name)

    @property
    def required(self) -> list[str]:
        """Columns a typed source table must hold, in contract order."""
        return [*self.keys, *self.text, *self.feature_names]

    @property
    def raw_columns(self) -> list[tuple[str, str]]:
        """(raw name, target name) pairs in output order."""
        pairs = [(k, k) for k in self.keys]
        pairs += [(self.text_source(t), t) for t in self.text]
        pairs += [(f.raw, f.name) for f in self.features]
        return pairs

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)


# The nutrition mart: three text columns and six per-100 g features with their
# inclusive valid ranges (energy 0-1000 kcal, salt 0-20 g, the rest 0-100 g).
NUTRITION = Contract(
    text=("product_code", "product_name", "brands"),
    features=(
        Feature("energy_kcal_100g", 0.0, 1000.0),
        Feature("fat_100g", 0.0, 100.0),
        Feature("carbohydrates_100g", 0.0, 100.0),
        Feature("sugars_100g", 0.0, 100.0),
        Feature("proteins_100g", 0.0, 100.0),
        Feature("salt_100g", 0.0, 20.0),
    ),
    model_text=("product_name", "brands"),
    text_sources=(("product_code", "code"),),
)

# Table names used by the nutrition jobs.
SOURCE_TABLE = "product_nutrition"
MART_TABLE = "dm_product_nutrition"
REFRESH_LOG_TABLE = "dm_refresh_log"
RESULTS_TABLE = "dm_kmeans_clusters"
QUARANTINE_TABLE = "dm_product_nutrition_rejected"


# Declared rules of the two history tables: key, NOT NULL columns and text
# length limits in characters.
REFRESH_LOG_RULES = {
    "key": ["run_id"],
    "not_null": ["run_id", "source_table", "mart_table", "rows_in_source", "rows_in_mart",
                 "dropped_rows", "created_at"],
    "max_length": {"run_id": 80, "source_table": 128, "mart_table": 128},
}
CLUSTER_RESULTS_RULES = {
    "key": ["run_id", "cluster_id"],
    "not_null": ["run_id", "source_table", "k", "seed", "sample_fraction", "rows_from_mart",
                 "rows_for_training", "silhouette", "model_path", "cluster_id", "cluster_count",
                 "created_at"],
    "max_length": {"run_id": 80, "source_table": 128, "model_path": 500},
}
