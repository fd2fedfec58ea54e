"""Key handling of the keyed store, written as explicit DataFrame operators.

A primary-keyed store silently changes data: rows sharing a key overwrite
each other (the last write wins), and set-typed columns lose order, repeats
and NULLs. These operators make both effects explicit so that every store
and every question can apply them the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from review_analytics.functions.columns import as_set
from review_analytics.tables import ORDER_COLUMN, SURROGATE_KEY
from review_analytics.workdir import shared_root

_ORDER_PREFIX = "__order_"


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (ORDER_COLUMN,),
) -> DataFrame:
    """Keep one row per key: the one with the largest ``order`` tuple.

    This is the upsert semantics of a primary-keyed store where a later
    delivery replaces an earlier one. It is an aggregation, not a window:
    ``max(struct(order..., payload...))`` is combined map-side before the
    shuffle, so a key held by a large share of the rows is reduced inside
    each task instead of being gathered into one. Rows that tie on the order
    columns are broken by the rest of the row, so the result never depends
    on partitioning or input order, and applying it twice changes nothing.
    Column order is kept.
    """
    key = list(key)
    order = list(order)
    payload = [c for c in df.columns if c not in key]
    packed = F.struct(
        *[F.col(c).alias(f"{_ORDER_PREFIX}{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*key).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in df.columns])


#: Keys that every executor may hold for a join.
BROADCAST_KEYS = 1_000_000


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[str] = (ORDER_COLUMN,)) -> DataFrame:
    """``latest_per_key`` for wide tables in which few keys repeat.

    The repeated keys are found from the key columns alone. Rows of all other
    keys pass through as they are, neither sorted nor shuffled, while there
    are ``BROADCAST_KEYS`` repeated keys at most; beyond that, the rows are
    joined by a shuffle. Finding the keys runs at once and reads the table an
    additional time.
    """
    shared_root(df.sparkSession)
    names = {c: f"__repeated_{i}" for i, c in enumerate(key)}
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    repeated = repeated.select(*[F.col(c).alias(n) for c, n in names.items()]).checkpoint()
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    return df.join(repeated, same, "left_anti").unionByName(latest_per_key(df.join(repeated, same, "left_semi"), key, order))


def array_columns_to_sets(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn array columns into the sets a keyed store keeps (see ``as_set``).

    ``columns`` defaults to every top-level array column. Other columns and
    the column order are unchanged; applying it twice equals applying it once.
    """
    arrays = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    targets = list(arrays) if columns is None else list(columns)
    return df.select(
        *[
            as_set(F.col(c), arrays[c].elementType).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def with_surrogate_key(df: DataFrame, column: str = SURROGATE_KEY) -> DataFrame:
    """Append a random version-4 UUID per row, so rows sharing a natural key all survive.

    ``uuid()`` is evaluated again whenever the plan runs again, so the keys
    only become fixed once written: store the result and read it back before
    relying on the values.
    """
    return df.withColumn(column, F.expr("uuid()"))


# Reference SQL over views named after the landed tables; tests run it on
# DuckDB and compare.

PRIMARY_KEY_DEDUP_SQL = """
SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
"""

TIP_KEY_DEDUP_SQL = """
SELECT * FROM tips QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1
"""

ARRAY_TO_SET_SQL = """
SELECT * REPLACE (
  coalesce(list_sort(list_distinct(attributes)), []) AS attributes,
  coalesce(list_sort(list_distinct(categories)), []) AS categories,
  coalesce(list_sort(list_distinct(hours)), []) AS hours)
FROM businesses
"""
