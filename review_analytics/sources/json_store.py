"""JSON-lines directories as a store, and loading the five tables from a store.

JSON lines are the interchange format of the deliveries. A table directory
is written at most once: a complete directory (with its manifest) is left
alone, and one without it raises, so a crashed write is never mistaken for a
finished one. NULL fields are omitted
from written lines and read back as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.parallel import run_concurrently
from review_analytics.sources import files
from review_analytics.sources.keyed_store import MissingTableError, read_keyed_table, read_stored, write_once
from review_analytics.tables import DATASET


def write_json_if_absent(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines at ``path`` unless complete there; 'written' or 'skipped'."""
    return write_once(df, path, "json")


def read_json_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a complete JSON-lines directory, with a declared schema when given."""
    return read_stored(spark, path, "json", schema)


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def status_report(rows: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``table_name, status, row_count`` from (name, status, stored table) triples, kept lazy."""
    parts = [
        _count_rows(stored).select(F.lit(name).alias("table_name"), F.lit(status).alias("status"), "row_count")
        for name, status, stored in rows
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def copy_dataset_to_json(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``<root>/<name>`` as JSON lines, every row kept, no key handling.

    Returns ``table_name, status, row_count`` with the rows each directory
    holds after the call.
    """
    statuses = run_concurrently(
        lambda item: write_json_if_absent(item[1], files.join(root, item[0])), tables.items(), lambda item: item[0]
    )
    done = [
        (name, statuses[name], read_json_table(spark, files.join(root, name), df.schema)) for name, df in tables.items()
    ]
    return status_report(done)


def load_dataset(
    spark: SparkSession,
    store: str,
    root: str,
    names: Mapping[str, str] | None = None,
    namespace: str = "review_data",
    schemas: Mapping[str, T.StructType] | None = None,
) -> dict[str, DataFrame]:
    """Open the five tables from one store; any missing table fails the whole load.

    ``store`` is 'json' (directories ``<root>/<table>``) or 'keyed'
    (``<root>/<namespace>/<table>``). ``names`` maps logical names (business,
    review, user, tip, checkin) to stored table names, defaulting to the
    logical names. ``schemas`` (by logical name) saves reading them from the
    files when they are known.
    """
    names = dict(names or {})
    loaded, missing = {}, []
    for spec in DATASET:
        stored = names.get(spec.name, spec.name)
        try:
            if store == "json":
                schema = (schemas or {}).get(spec.name)
                loaded[spec.name] = read_json_table(spark, files.join(root, stored), schema)
            elif store == "keyed":
                loaded[spec.name] = read_keyed_table(spark, root, namespace, stored, (schemas or {}).get(spec.name))
            else:
                raise ValueError(f"unknown store {store!r}; use 'json' or 'keyed'")
        except MissingTableError:
            missing.append(f"{spec.name} ({stored})")
    if missing:
        raise MissingTableError("cannot open table(s) " + ", ".join(missing) + f" in {store} store {root}")
    return loaded


def dataset_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for loaded tables."""
    parts = [_count_rows(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
