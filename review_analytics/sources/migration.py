"""Copying a keyed store to another storage format or location, with proof that the copy is whole."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.parallel import run_concurrently
from review_analytics.sources import files
from review_analytics.sources.json_store import status_report
from review_analytics.sources.keyed_store import MissingTableError, read_stored, write_once
from review_analytics.tables import DATASET


class DifferentCopyError(RuntimeError):
    """A copied table doesn't hold the rows of its source."""


@dataclass(frozen=True)
class Store:
    """Tables in one folder of a local disk, HDFS or S3, in one of Spark's file formats with its options."""

    folder: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return files.join(self.folder, table)

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        return read_stored(spark, self.path(table), self.file_format, schema, self.options)


def _canonical(f: T.StructField) -> list[Column]:
    """What counts of a column: a list's order doesn't, and no list equals an empty one."""
    column = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.ArrayType):
        items = F.sort_array(F.coalesce(column, F.array().cast(f.dataType)))
        return [F.size(items), F.transform(items, lambda x: F.xxhash64(x.isNull(), x))]
    return [column.isNull(), column]


def digest(df: DataFrame) -> DataFrame:
    """One row that is equal for tables with the same rows in any order: their number and two sums of their hashes."""
    values = [c for f in sorted(df.schema.fields, key=lambda f: f.name) for c in _canonical(f)]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), *sums)


def migrate(spark: SparkSession, source: Store, target: Store, tables: Sequence[str] = tuple(s.name for s in DATASET)) -> DataFrame:
    """Copy all tables of ``source`` to ``target``; ``table_name, status, row_count`` of the target.

    A table that is complete in the target is skipped and stays as it is. A
    table that is missing from the source, or incomplete in the target, fails
    the call before anything is written. Afterwards every target table is read
    back and compared with its source, and a difference fails the call.
    """
    missing = [t for t in tables if files.write_state(source.path(t)) == "absent"]
    if missing:
        raise MissingTableError(f"no table {', '.join(missing)} in {source.folder}")
    for table in tables:
        files.write_state(target.path(table))
    rows = {t: source.read(spark, t) for t in tables}

    def copy(table: str) -> tuple[str, bool]:
        status = write_once(rows[table], target.path(table), target.file_format, target.options)
        stored = target.read(spark, table, rows[table].schema)
        return status, digest(stored).first() == digest(rows[table]).first()

    done = run_concurrently(copy, tables, str)
    different = [t for t, (_, equal) in done.items() if not equal]
    if different:
        raise DifferentCopyError(f"{', '.join(different)} in {target.folder} differs from {source.folder}")
    return status_report([(t, status, target.read(spark, t, rows[t].schema)) for t, (status, _) in done.items()])
