"""A primary-keyed table store on Parquet.

A keyed table lives at ``<root>/<namespace>/<table>`` and holds one row per
primary key, the latest delivery winning, with array columns stored as sets.
That is the data a wide-column store with ``PRIMARY KEY`` and ``set<T>``
columns would hold after the same writes; here it is produced by explicit
operators and stored as Parquet so any Spark cluster can read it with
column pruning and filter push-down.

Writes are once-only and safe to re-run: a table with a manifest is complete
and skipped; a new one gets its manifest after Spark has committed its files.
A failed write removes its files; one that was killed leaves them, nothing
reads them, and the next write of that table raises, naming it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.operators.keys import array_columns_to_sets, latest_per_key, with_surrogate_key
from review_analytics.sources import files
from review_analytics.tables import SURROGATE_KEY

_SCALARS = (T.StringType, T.IntegerType, T.LongType, T.DoubleType)


class UnsupportedTypeError(TypeError):
    """A column has a type the keyed store cannot hold."""


class MissingTableError(FileNotFoundError):
    """A table asked for is not in the store."""


def is_storable(data_type: T.DataType) -> bool:
    """string, int, bigint, double, and arrays (sets) of these."""
    if isinstance(data_type, T.ArrayType):
        return isinstance(data_type.elementType, _SCALARS)
    return isinstance(data_type, _SCALARS)


def unsupported_columns(schema: T.StructType) -> list[tuple[str, str]]:
    """``(column, type)`` for every top-level column the store cannot hold."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if not is_storable(f.dataType)]


def check_storable(schema: T.StructType, table: str) -> None:
    bad = unsupported_columns(schema)
    if bad:
        listed = ", ".join(f"{name} ({kind})" for name, kind in bad)
        raise UnsupportedTypeError(f"table {table}: the keyed store cannot hold column(s) {listed}")


def table_path(root: str, namespace: str, table: str) -> str:
    return files.join(root, namespace, table)


def prepare_keyed_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] | None,
    key_is_unique: bool = True,
    drop: Sequence[str] = (),
) -> tuple[DataFrame, tuple[str, ...]]:
    """The rows the store holds for ``df`` and the stored key.

    Unique keys keep the latest row per key by ``order``; a non-unique key is
    extended with a random ``key_uuid`` so every row survives. Arrays become
    sets. A NULL key makes the write fail, naming the column, because no
    keyed store can hold it.
    """
    key = tuple(key)
    if key_is_unique:
        # Without an order column the largest whole row wins, which is still
        # the same row under any partitioning.
        rows = latest_per_key(df, key, order or ())
        stored_key = key
    else:
        rows = with_surrogate_key(df)
        stored_key = key + (SURROGATE_KEY,)
    rows = rows.drop(*drop)
    rows = array_columns_to_sets(rows)
    guarded = []
    for c in rows.columns:
        if c in key:
            message = F.lit(f"NULL value in key column {c}")
            guarded.append(F.when(F.col(c).isNotNull(), F.col(c)).otherwise(F.raise_error(message)).alias(c))
        else:
            guarded.append(F.col(c))
    return rows.select(*guarded), stored_key


def write_keyed_table(
    df: DataFrame,
    root: str,
    namespace: str,
    table: str,
    key: Sequence[str],
    order: Sequence[str] | None = ("seq",),
    key_is_unique: bool = True,
    drop: Sequence[str] = (),
    strict_types: bool = True,
) -> str:
    """Create ``namespace.table`` from ``df`` once; 'written' or 'skipped'.

    ``order`` names the columns whose largest value wins among rows sharing a
    key (the delivery order); ``drop`` names helper columns not to store.
    With ``strict_types`` every column must be storable (see
    ``is_storable``); the check runs on the schema before any data moves.
    """
    return write_keyed_table_with_schema(
        df, root, namespace, table, key, order, key_is_unique, drop, strict_types
    )[0]


def write_keyed_table_with_schema(
    df: DataFrame,
    root: str,
    namespace: str,
    table: str,
    key: Sequence[str],
    order: Sequence[str] | None = ("seq",),
    key_is_unique: bool = True,
    drop: Sequence[str] = (),
    strict_types: bool = True,
) -> tuple[str, T.StructType | None]:
    """``write_keyed_table``, also returning the stored schema when this call wrote the table."""
    target = table_path(root, namespace, table)
    if files.write_state(target) == "complete":
        return "skipped", None
    rows, stored_key = prepare_keyed_rows(df, key, order, key_is_unique, drop)
    if strict_types:
        check_storable(rows.schema, f"{namespace}.{table}")
    return files.write_once(target, rows.sortWithinPartitions(*stored_key).write.parquet), rows.schema


def save_through_connector(
    df: DataFrame,
    connector: str,
    options: Mapping[str, str],
    key: Sequence[str],
    order: Sequence[str] | None = ("seq",),
    key_is_unique: bool = True,
    drop: Sequence[str] = (),
) -> None:
    """Add the rows a keyed table holds for ``df`` to a database's table, by its Spark connector.

    ``connector`` is the data source's name and ``options`` say which table.
    The database replaces rows under keys that it already has.
    """
    rows, _ = prepare_keyed_rows(df, key, order, key_is_unique, drop)
    check_storable(rows.schema, connector)
    rows.write.format(connector).options(**options).mode("append").save()


def read_keyed_table(
    spark: SparkSession, root: str, namespace: str, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a whole keyed table by namespace and name; raise if it is absent or incomplete.

    With ``schema`` (known when the caller just wrote the table) no job is
    needed to read file footers.
    """
    return read_stored(spark, table_path(root, namespace, table), "parquet", schema)


def read_stored(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A table that ``write_once`` has completed at ``path``; raise if it is absent or incomplete."""
    if files.write_state(path) == "absent":
        raise MissingTableError(f"table {path} does not exist")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(file_format).options(**(options or {})).load(files.data_folder(path))


def stored_row_count(spark: SparkSession, root: str, namespace: str, table: str) -> DataFrame:
    """One row ``row_count`` for a stored table, computed lazily from Parquet metadata."""
    return read_keyed_table(spark, root, namespace, table).agg(F.count(F.lit(1)).alias("row_count"))


def write_parquet_once(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path`` unless complete there; 'written' or 'skipped'.

    Same once-only rules as keyed tables, without key handling: for side
    tables such as quarantined lines or stored surrogate keys.
    """
    return write_once(df, path, "parquet")


def write_once(df: DataFrame, path: str, file_format: str, options: Mapping[str, str] | None = None) -> str:
    """``write_parquet_once`` for any of Spark's file formats."""
    return files.write_once(path, df.write.format(file_format).options(**(options or {})).save)
