"""Top-k rows per group without gathering a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
    spread_by: Sequence[str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank_column``.

    A plain ``row_number()`` window puts each group into a single task, so
    one very large group (a city holding a fifth of the data) would make one
    straggler. This runs in two rounds instead: each group is first split
    into ``buckets`` sub-groups by a hash of ``spread_by`` and the top ``k``
    of every sub-group survive; the second round ranks at most
    ``buckets * k`` survivors per group. The result is exact as long as
    ``order`` is a total order within a group (add a unique column last).
    """
    group = list(group)
    spread_by = list(spread_by) if spread_by else [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(buckets))
    first = Window.partitionBy(*group, "__bucket").orderBy(*order)
    survivors = (
        df.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(first))
        .where(F.col("__r") <= k)
        .drop("__r", "__bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_column, F.row_number().over(final)).where(F.col(rank_column) <= k)
