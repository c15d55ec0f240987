"""Stored tables: Parquet folders or JDBC tables behind one small interface.

Jobs write whole snapshots (overwrite) or history rows (append). Appends
match columns by name and check them against the stored table first, so a
batch with its columns in another order lands correctly and a batch with
missing or extra columns is refused before anything is written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import join, path_exists


class SchemaMismatchError(ValueError):
    """An append whose columns do not match the stored table."""


def _align(df: DataFrame, stored: DataFrame, table: str, any_case: bool = False) -> DataFrame:
    """`df` with the stored columns in their order; refuses other names, and
    types that do not widen to the stored ones."""
    plain = str.lower if any_case else str
    have, want = {plain(c): c for c in df.columns}, {plain(c): c for c in stored.columns}
    if have.keys() != want.keys():
        raise SchemaMismatchError(
            f"Append to '{table}': missing {sorted(want.keys() - have.keys())}, "
            f"unexpected {sorted(have.keys() - want.keys())}")
    types = dict(df.dtypes)
    other = [c for k, c in want.items() if not _fits(types[have[k]], dict(stored.dtypes)[c])]
    if other:
        raise SchemaMismatchError(f"Append to '{table}': other types in {sorted(other)}")
    return df.select(*[F.col(f"`{have[k]}`").cast(stored.schema[c].dataType).alias(c) for k, c in want.items()])


def _fits(new: str, stored: str) -> bool:
    """Whether every value of type `new` is a value of type `stored`."""
    order = ["tinyint", "smallint", "int", "bigint"]
    text = ("string", "varchar", "char")
    return (new == stored or (new.startswith(text) and stored.startswith(text))
            or (new in order and stored in order and order.index(new) <= order.index(stored))
            or (new, stored) == ("float", "double"))


class ParquetStore:
    """Tables as Parquet folders under one root, in a shared file system.

    Every overwrite writes a snapshot folder of its own, which counts only
    once Spark has marked it complete, so a write that fails half-way leaves
    the table as it was, and a reader keeps the snapshot it began with. Older
    snapshots stay until whoever owns the root removes them.
    """

    SNAPSHOT = "snapshot-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return join(self.root, table)

    def _snapshots(self, table: str) -> dict[int, bool]:
        """The table's snapshots by number, and whether each is complete."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return {int(n.removeprefix(self.SNAPSHOT)): path_exists(self.spark, join(self.path(table), n, "_SUCCESS"))
                for n in names if n.startswith(self.SNAPSHOT)}

    def _current(self, table: str) -> str | None:
        whole = [n for n, complete in self._snapshots(table).items() if complete]
        return join(self.path(table), f"{self.SNAPSHOT}{max(whole):06d}") if whole else None

    def exists(self, table: str) -> bool:
        return self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._current(table) or self.path(table))

    def snapshots(self, table: str) -> Iterator[DataFrame]:
        """The table's complete snapshots, newest first."""
        for number, complete in sorted(self._snapshots(table).items(), reverse=True):
            if complete:
                yield self.spark.read.parquet(join(self.path(table), f"{self.SNAPSHOT}{number:06d}"))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the table with `df` as a whole snapshot."""
        number = max(self._snapshots(table), default=0) + 1
        df.write.parquet(join(self.path(table), f"{self.SNAPSHOT}{number:06d}"))

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows, matching columns by name; earlier files are untouched."""
        current = self._current(table)
        if current is None:
            self.overwrite(df, table)
        else:
            _align(df, self.read(table), table).write.mode("append").parquet(current)


class JdbcStore:
    """Tables in a relational database over JDBC.

    Overwrite uses `truncate`, so the table keeps its declared column types,
    keys and NOT NULL rules. Reads can be split over partitions by value
    ranges of a numeric column.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def read(self, table: str, partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, partitions: int | None = None,
             fetch_size: int = 10000) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        reader = reader.option("fetchsize", str(fetch_size))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower)).option("upperBound", str(upper))
                      .option("numPartitions", str(partitions or 4)))
        return reader.load()

    def snapshots(self, table: str) -> Iterator[DataFrame]:
        """The table as it is now; a database keeps no earlier ones."""
        yield self.read(table)

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
            return True
        except Exception as error:
            if re.search(r"SQLSyntaxError|does(?: not|n't) exist|no such table|not found", str(error), re.I):
                return False
            raise

    def _writer(self, df: DataFrame, table: str, mode: str):
        w = df.write.format("jdbc").option("url", self.url).option("dbtable", table).mode(mode)
        for k, v in self.properties.items():
            w = w.option(k, v)
        return w

    def overwrite(self, df: DataFrame, table: str) -> None:
        self._writer(df, table, "overwrite").option("truncate", "true").save()

    def append(self, df: DataFrame, table: str) -> None:
        if self.exists(table):
            df = _align(df, self.read(table), table, any_case=True)
        self._writer(df, table, "append").save()


def overwrite_table(df: DataFrame, store, table: str) -> None:
    store.overwrite(df, table)


def append_table(df: DataFrame, store, table: str) -> None:
    store.append(df, table)
