"""What each mart refresh changed.

Every refresh replaces the mart as a whole. Readers that keep a copy need only
the rows that came or went, which are worked out here from the source
snapshots that the refreshes read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.contract import NUTRITION, Contract
from martkit.functions.numbers import parse_number
from martkit.operators.columns import project_mart
from martkit.operators.filters import valid
from martkit.plans.oracle_sql import sql_trim
from martkit.session import read_input

INSERT = "insert"
DELETE = "delete"
#: Copies of one row that a task writes out at a time.
COPIES = 10_000


def refresh_runs(snapshots: DataFrame) -> DataFrame:
    """Every refresh with its place in order and the refresh after it."""
    in_order = Window.orderBy("run_id")  # one row a refresh
    return snapshots.select("run_id").distinct().select(
        "run_id", F.row_number().over(in_order).alias("number"), F.lead("run_id").over(in_order).alias("next_run"))


def mart_rows(snapshots: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """The mart of every run: its valid rows, typed and trimmed, with `_run`."""
    numbers = {f: parse_number(f) for f in contract.feature_names}
    rows = project_mart(snapshots.withColumns(numbers).withColumnRenamed("run_id", "_run"),
                        Contract(keys=("_run", *contract.keys), text=contract.text, features=contract.features))
    return rows.where(valid(contract))


def mart_bags(snapshots: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """The distinct rows of every run's mart with `n`, their copies."""
    return mart_rows(snapshots, contract).groupBy("_run", *contract.required).agg(F.count("*").alias("n"))


def repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Every row as often as its `times` say, in blocks that tasks can share."""
    blocks = rows.withColumn("_from", F.explode(F.sequence(F.lit(1), times, F.lit(COPIES))))
    copies = F.sequence("_from", F.least(F.col("_from") + COPIES - 1, times))
    return blocks.withColumn("_copy", F.explode(copies)).drop("_from", "_copy")


def mart_changes(snapshots: DataFrame, contract: Contract = NUTRITION) -> DataFrame:
    """One row per mart row that a run added or removed against the run before
    it, by `run_id`; the first run adds all of its rows.

    Marts are bags, so copies are counted. A row's count enters with its own
    run and leaves with the next: what is left of the two is the change.
    """
    following, columns = refresh_runs(snapshots), contract.required
    moves = F.array(F.struct(F.col("run_id"), F.col("n").alias("n")),
                    F.struct(F.col("next_run").alias("run_id"), (-F.col("n")).alias("n")))
    moved = mart_bags(snapshots, contract).join(following, F.col("_run") == F.col("run_id")).select(*columns, F.inline(moves))
    changed = moved.where("run_id is not null").groupBy("run_id", *columns).agg(F.sum("n").alias("n")).where("n <> 0")
    return repeated(changed, F.abs("n")).select(
        "run_id", F.when(F.col("n") > 0, INSERT).otherwise(DELETE).alias("change"), *columns)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of every refresh whose source snapshot is stored."""
    return mart_changes(read_input(spark, data_dir, "source_snapshots"))


_NUMERAL = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_NUMBERS = ", ".join(f"CASE WHEN regexp_matches({f}, {_NUMERAL}) THEN CAST(trim({f}) AS DOUBLE) END AS {f}"
                     for f in NUTRITION.feature_names)
_TEXTS = ", ".join(f"{sql_trim(t)} AS {t}" for t in NUTRITION.text)
_BOUNDS = " AND ".join(f"{f.name} BETWEEN {f.low} AND {f.high}" for f in NUTRITION.features)
_COLUMNS = ", ".join(NUTRITION.required)
SNAPSHOT_CHANGES_SQL = f"""
WITH runs AS (SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run
              FROM (SELECT DISTINCT run_id FROM source_snapshots)),
mart AS (SELECT * FROM (SELECT run_id, {_TEXTS}, {_NUMBERS} FROM source_snapshots) WHERE {_BOUNDS}),
copies AS (SELECT *, row_number() OVER (PARTITION BY run_id, {_COLUMNS}) AS copy FROM mart),
earlier AS (SELECT next_run AS run_id, copies.* EXCLUDE run_id FROM copies JOIN runs USING (run_id)
            WHERE next_run IS NOT NULL),
changes AS (SELECT 'insert' AS change, * FROM (SELECT run_id, {_COLUMNS}, copy FROM copies
                EXCEPT SELECT run_id, {_COLUMNS}, copy FROM earlier)
            UNION ALL SELECT 'delete', * FROM (SELECT run_id, {_COLUMNS}, copy FROM earlier
                EXCEPT SELECT run_id, {_COLUMNS}, copy FROM copies))
SELECT run_id, change, {_COLUMNS} FROM changes
"""
