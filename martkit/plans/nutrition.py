"""Nutrition feed and mart jobs, each a function of (spark, data_dir).

`data_dir` holds the input tables as `<name>.parquet`: `product_feed` (the
raw all-text feed) and `typed_products` (a typed source table). Jobs that
store tables write under a fresh folder in the session's shared checkpoint
folder. Each job that has an exact answer in SQL has it beside it, as the
constant its tests compare with.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contract import (
    MART_TABLE,
    NUTRITION,
    QUARANTINE_TABLE,
    REFRESH_LOG_TABLE,
    SOURCE_TABLE,
    Contract,
    Feature,
)
from martkit.functions import numbers as numfn
from martkit.functions import text as textfn
from martkit.functions.runs import new_run
from martkit.operators import audit, columns, filters
from martkit.operators.lineage import add_lineage
from martkit.plans import ingest, mart
from martkit.plans.oracle_sql import (
    sql_loaded_feed,
    sql_parse_decimal_comma,
    sql_trim,
    sql_valid,
)
from martkit.session import read_input, work_dir
from martkit.sources.tables import ParquetStore

FEED = "product_feed"
TYPED = "typed_products"
FEATURES = NUTRITION.feature_names
_FEATURE_LIST = ", ".join(FEATURES)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, FEED)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, TYPED)


def typed_mart(spark: SparkSession, data_dir: str, at: datetime | None = None) -> DataFrame:
    """build_mart's rows of typed_products (lazy, no writes)."""
    return mart.build_mart(typed(spark, data_dir), NUTRITION, TYPED, at or _now())


def loaded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as load_source types it (lazy, no writes)."""
    return ingest.load_source(feed(spark, data_dir), NUTRITION)


# ------------------------------------------------------------ feed, columns

def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's contract columns renamed to target names, values as text."""
    return columns.map_columns(feed(spark, data_dir), NUTRITION)


MAP_COLUMNS_SQL = (
    "SELECT code AS product_code, product_name, brands, " + _FEATURE_LIST + " FROM product_feed"
)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's three text columns without leading/trailing U+0020."""
    return feed(spark, data_dir).select(
        textfn.trim_text("code").alias("product_code"),
        textfn.trim_text("product_name").alias("product_name"),
        textfn.trim_text("brands").alias("brands"),
    )


TRIM_TEXT_SQL = (
    f"SELECT {sql_trim('code')} AS product_code, {sql_trim('product_name')} AS product_name, "
    f"{sql_trim('brands')} AS brands FROM product_feed"
)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's code and its six features parsed with the decimal-comma rule."""
    return feed(spark, data_dir).select(
        "code", *[numfn.parse_decimal_comma(f.raw).alias(f.name) for f in NUTRITION.features]
    )


PARSE_DECIMAL_COMMA_SQL = (
    "SELECT code, "
    + ", ".join(f"{sql_parse_decimal_comma(f)} AS {f}" for f in FEATURES)
    + " FROM product_feed"
)


def load_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed source rows the loader writes (lazy)."""
    return loaded_feed(spark, data_dir)


LOADED_FEED_SQL = sql_loaded_feed(NUTRITION)


def feed_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feature column: present, unparsed, not finite, out of range."""
    return audit.parse_failures(feed(spark, data_dir), NUTRITION)


def _parse_failures_sql() -> str:
    parts = []
    for f in NUTRITION.features:
        p = sql_parse_decimal_comma(f.raw)
        fin = f"({p} IS NOT NULL AND NOT isnan({p}) AND NOT isinf({p}))"
        parts.append(
            f"SELECT '{f.name}' AS column_name, count({f.raw}) AS present, "
            f"CAST(count_if({f.raw} IS NOT NULL AND {p} IS NULL) AS BIGINT) AS unparsed, "
            f"CAST(count_if({p} IS NOT NULL AND NOT {fin}) AS BIGINT) AS not_finite, "
            f"CAST(count_if({fin} AND NOT ({p} BETWEEN {f.low} AND {f.high})) AS BIGINT) AS out_of_range "
            f"FROM product_feed"
        )
    return " UNION ALL ".join(parts)


FEED_PARSE_FAILURES_SQL = _parse_failures_sql()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: read, written by the loader, mart, training.

    One aggregate over the loaded feed gives all four numbers: the loader
    drops nothing and training at fraction 1 uses every mart row.
    """
    counts = loaded_feed(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_if(filters.valid(NUTRITION)).alias("mart")
    )
    return counts.selectExpr(
        "stack(4, 'read', all_rows, 'written', all_rows, 'mart', mart, 'training', mart) "
        "AS (stage, row_count)"
    )


ROW_COUNTS_SQL = (
    f"WITH loaded AS ({sql_loaded_feed(NUTRITION)}), "
    f"c AS (SELECT count(*) AS n, CAST(count_if({sql_valid(NUTRITION)}) AS BIGINT) AS m FROM loaded) "
    "SELECT 'read' AS stage, n AS row_count FROM c UNION ALL SELECT 'written', n FROM c "
    "UNION ALL SELECT 'mart', m FROM c UNION ALL SELECT 'training', m FROM c"
)


def brand_nutrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed brands text (taken whole, case kept, NULL its own group):
    valid products and their mean energy.

    The validity test runs inside the aggregate rather than as a filter, so
    each feature is parsed once per row (a filter would be pushed below the
    parsing projection and parse again). A brand on a large share of rows is
    fine: the aggregation combines map-side before the shuffle.
    """
    rows = loaded_feed(spark, data_dir)
    ok = filters.valid(NUTRITION)
    sums = rows.groupBy(F.col("brands").alias("brand")).agg(
        F.count_if(ok).alias("products"),
        F.avg(F.when(ok, F.col("energy_kcal_100g"))).alias("avg_energy_kcal_100g"),
    )
    return sums.where(F.col("products") > 0)


BRAND_NUTRITION_SUMMARY_SQL = (
    f"WITH loaded AS ({sql_loaded_feed(NUTRITION)}) "
    "SELECT brands AS brand, count(*) AS products, avg(energy_kcal_100g) AS avg_energy_kcal_100g "
    f"FROM loaded WHERE {sql_valid(NUTRITION)} GROUP BY brands"
)


# ------------------------------------------------------------ mart rules

def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check typed_products has every contract column; one row per column."""
    df = typed(spark, data_dir)
    columns.require_columns(df, NUTRITION.required, TYPED)
    return column_presence_of(df)


def column_presence_of(df: DataFrame) -> DataFrame:
    return columns.column_presence(df, NUTRITION.required)


REQUIRE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, true AS present" for c in NUTRITION.required
)


def mart_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_products with text trimmed and features as doubles; no filter."""
    return columns.project_mart(typed(spark, data_dir), NUTRITION)


MART_PROJECTION_SQL = (
    f"SELECT {sql_trim('product_code')} AS product_code, {sql_trim('product_name')} AS product_name, "
    f"{sql_trim('brands')} AS brands, {_FEATURE_LIST} FROM typed_products"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_products rows whose six features are all neither NULL nor NaN."""
    return filters.drop_incomplete(typed(spark, data_dir), NUTRITION)


DROP_INCOMPLETE_SQL = "SELECT * FROM typed_products WHERE " + " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES
)


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_products rows whose every feature is inside its closed range."""
    return filters.filter_ranges(typed(spark, data_dir), NUTRITION)


RANGE_FILTER_SQL = f"SELECT * FROM typed_products WHERE {sql_valid(NUTRITION)}"


def lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """typed_products with source_table and one refresh time on every row."""
    return add_lineage(typed(spark, data_dir), TYPED, _now())


def refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh log row of run 'R1' over typed_products, from one aggregate."""
    return audit.refresh_audit(typed(spark, data_dir), NUTRITION, "R1", TYPED, MART_TABLE, _now())


def mart_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first failed rule of the mart refresh ('kept' for valid rows)."""
    return audit.drop_reasons(typed(spark, data_dir), NUTRITION)


def _reason_sql() -> str:
    inc = " OR ".join(f"{f} IS NULL OR isnan({f})" for f in FEATURES)
    whens = " ".join(
        f"WHEN NOT coalesce({f.name} BETWEEN {f.low} AND {f.high}, false) "
        f"THEN 'out_of_range:{f.name}'" for f in NUTRITION.features
    )
    return f"CASE WHEN {inc} THEN 'incomplete' {whens} ELSE 'kept' END"


MART_DROP_REASONS_SQL = (
    f"SELECT {_reason_sql()} AS reason, count(*) AS rows FROM typed_products GROUP BY 1"
)


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job's columns of the mart rows: model text, features."""
    return columns.project_training(typed_mart(spark, data_dir), NUTRITION, MART_TABLE)


_TYPED_MART_WHERE = f"FROM typed_products WHERE {sql_valid(NUTRITION)}"

TRAINING_PROJECTION_SQL = (
    f"SELECT {sql_trim('product_name')} AS product_name, {sql_trim('brands')} AS brands, "
    f"{_FEATURE_LIST} {_TYPED_MART_WHERE}"
)


def audit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh-log rows whose counts do not add up."""
    return audit.inconsistent_log_rows(read_input(spark, data_dir, REFRESH_LOG_TABLE))


AUDIT_CONSISTENCY_SQL = (
    "SELECT run_id, created_at, rows_in_source, rows_in_mart, dropped_rows, "
    "rows_in_source - rows_in_mart - dropped_rows AS gap FROM dm_refresh_log "
    "WHERE coalesce(rows_in_source - rows_in_mart - dropped_rows <> 0 OR rows_in_mart > rows_in_source "
    "OR rows_in_source < 0 OR rows_in_mart < 0 OR dropped_rows < 0, true)"
)


# ------------------------------------------------------------ jobs that store tables

def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart from typed_products: replace the mart, append the log
    row, write the run record; returns the stored mart."""
    store = ParquetStore(spark, work_dir(spark, "build_mart"))
    mart.refresh_mart(typed(spark, data_dir), store, new_run(), NUTRITION, source_table=TYPED,
                      records_dir=store.path("runs"))
    return store.read(MART_TABLE)


BUILD_MART_SQL = (
    f"SELECT {sql_trim('product_code')} AS product_code, {sql_trim('product_name')} AS product_name, "
    f"{sql_trim('brands')} AS brands, {_FEATURE_LIST}, 'typed_products' AS source_table "
    f"{_TYPED_MART_WHERE}"
)


def mart_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then refresh the mart from the loaded table; returns
    the stored mart."""
    store = ParquetStore(spark, work_dir(spark, "mart_from_feed"))
    ingest.run_load(feed(spark, data_dir), store, NUTRITION, SOURCE_TABLE)
    mart.refresh_mart(store.read(SOURCE_TABLE), store, new_run(), NUTRITION,
                      source_table=SOURCE_TABLE, records_dir=store.path("runs"))
    return store.read(MART_TABLE)


MART_FROM_FEED_SQL = (
    f"WITH loaded AS ({sql_loaded_feed(NUTRITION)}) SELECT *, 'product_nutrition' AS source_table "
    f"FROM loaded WHERE {sql_valid(NUTRITION)}"
)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine typed_products rows the refresh drops, with their reason,
    as a table beside the mart; returns the stored quarantine table."""
    store = ParquetStore(spark, work_dir(spark, "rejected_rows"))
    mart.refresh_mart(typed(spark, data_dir), store, new_run(), NUTRITION, source_table=TYPED,
                      quarantine_table=QUARANTINE_TABLE)
    return store.read(QUARANTINE_TABLE)


REJECTED_ROWS_SQL = (
    f"SELECT * FROM (SELECT *, {_reason_sql()} AS reason FROM typed_products) WHERE reason <> 'kept'"
)


# The order-line contract: keys copied, two flags trimmed, four measures with
# their valid ranges.
LINEITEM = Contract(
    keys=("l_orderkey", "l_linenumber"),
    text=("l_returnflag", "l_linestatus"),
    features=(
        Feature("l_quantity", 1.0, 50.0),
        Feature("l_extendedprice", 0.0, 200000.0),
        Feature("l_discount", 0.0, 0.1),
        Feature("l_tax", 0.0, 0.08),
    ),
)


def lineitem_contract_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same refresh under the order-line contract; returns the stored mart."""
    store = ParquetStore(spark, work_dir(spark, "lineitem_mart"))
    mart.refresh_mart(read_input(spark, data_dir, "lineitem"), store, new_run(), LINEITEM,
                      source_table="lineitem", mart_table="dm_lineitem")
    return store.read("dm_lineitem")


LINEITEM_CONTRACT_MART_SQL = (
    "SELECT l_orderkey, l_linenumber, trim(l_returnflag, ' ') AS l_returnflag, "
    "trim(l_linestatus, ' ') AS l_linestatus, l_quantity, l_extendedprice, l_discount, l_tax, "
    f"'lineitem' AS source_table FROM lineitem WHERE {sql_valid(LINEITEM)}"
)


# ------------------------------------------------------------ product versions

CONTENT = ["product_name", "brands", *FEATURES]


def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each product in the feed.

    The feed repeats a code when a product is edited: later rows carry a later
    last_modified_t and changed values. Per trimmed, non-NULL code (also one without any readable time) this keeps
    the distinct typed rows with the greatest last_modified_t (Unix seconds),
    with how many feed rows the code has and whether several different rows
    share that newest time.

    Only aggregations and equi-joins: exact repeats collapse map-side, the
    per-code newest time and row count are a grouped aggregate, and the
    versions join back to it on the code, a join that adaptive execution can
    split when one code holds a large share of the rows (a window per code
    could not be split).
    """
    raw = feed(spark, data_dir)
    typed_rows = raw.select(
        textfn.trim_text("code").alias("product_code"),
        textfn.trim_text("product_name").alias("product_name"),
        textfn.trim_text("brands").alias("brands"),
        *[numfn.parse_decimal_comma(f.raw).alias(f.name) for f in NUTRITION.features],
        F.col("last_modified_t").try_cast("bigint").alias("last_modified_t"),
    ).where(F.col("product_code").isNotNull())
    versions = typed_rows.groupBy("product_code", "last_modified_t", *CONTENT).agg(
        F.count(F.lit(1)).alias("copies"))
    per_code = versions.groupBy("product_code").agg(
        F.sum("copies").cast("bigint").alias("feed_rows"),
        F.max("last_modified_t").alias("newest"))
    newest = versions.join(per_code, "product_code").where(
        F.col("last_modified_t").eqNullSafe(F.col("newest")))
    shared = newest.groupBy("product_code").agg(
        (F.count(F.lit(1)) > 1).alias("conflicting"))
    return newest.join(shared, "product_code").select(
        "product_code", *CONTENT, "last_modified_t", "feed_rows", "conflicting")


def _latest_versions_sql() -> str:
    feats = ", ".join(f"{sql_parse_decimal_comma(f)} AS {f}" for f in FEATURES)
    content = ", ".join(CONTENT)
    return (
        f"WITH t AS (SELECT {sql_trim('code')} AS product_code, {sql_trim('product_name')} AS product_name, "
        f"{sql_trim('brands')} AS brands, {feats}, TRY_CAST(last_modified_t AS BIGINT) AS last_modified_t "
        "FROM product_feed WHERE code IS NOT NULL), "
        f"v AS (SELECT product_code, last_modified_t, {content}, count(*) AS copies FROM t GROUP BY ALL), "
        "w AS (SELECT *, sum(copies) OVER (PARTITION BY product_code) AS feed_rows, "
        "max(last_modified_t) OVER (PARTITION BY product_code) AS newest FROM v), "
        "x AS (SELECT * FROM w WHERE last_modified_t IS NOT DISTINCT FROM newest) "
        f"SELECT product_code, {content}, last_modified_t, CAST(feed_rows AS BIGINT) AS feed_rows, "
        "count(*) OVER (PARTITION BY product_code) > 1 AS conflicting FROM x"
    )


LATEST_PRODUCT_VERSIONS_SQL = _latest_versions_sql()
