"""Equi-joins whose hot keys Spark can split over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEALT = "__dealt_by"


def skew_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` with the rows of a hot key spread when needed.

    Adaptive execution splits a large join partition only if both inputs come
    straight from a shuffle made for the join. An input grouped by the join
    key is already dealt out by it and gets no such shuffle, so a key with a
    third of all rows would stay in one task. Joining on a hash of the key
    as well asks for a shuffle on both sides; the grouped side, one row for
    each key, is the small one. NULL keys match nothing, as in any join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dealt = F.xxhash64(*keys)
    return left.withColumn(_DEALT, dealt).join(right.withColumn(_DEALT, dealt), [*keys, _DEALT], how).drop(_DEALT)
