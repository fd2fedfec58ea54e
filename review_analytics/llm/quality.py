"""Documents that are junk by fixed rules, or outliers among those of their language and source.

Each text has a vector of five figures: word length and the shares of symbols,
capitals, repeated word windows and repeated lines, transformed so that their
spread is even. For each language and source, the minimum-covariance-determinant
estimate (Rousseeuw and Van Driessen, 1999) gives a centre and covariance that
a quarter of odd documents can't move: starting from medians, the three
quarters nearest to the centre give the next centre and covariance, until the
determinants settle. Each step is two grouped aggregations over all documents;
a floor under each variance (Boudt et al., 2020) keeps the matrix regular when
a figure is nearly always zero. Documents too far from the centre in
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.text import SPACE, Words, mix, slices, span_hashes, sums_by_text, text_bytes
from review_analytics.operators.joins import skew_join
from review_analytics.workdir import stored

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
CAPITAL = np.zeros(256, dtype=bool)
CAPITAL[ord("A") : ord("Z") + 1] = True
WINDOW_WORDS = 8
#: Bytes of text counted at once, unless a single text is longer; the counts take about 90 times as much memory.
COUNTED_BYTES = 1 << 19

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
FIGURES = ["word_length", "symbols", "capitals", "repeats", "dup_lines"]
#: Least standard deviation that a figure is taken to have. Sound short texts
#: differ much in their repeats, for which there is a fixed rule besides.
FLOORS = [0.08, 0.06, 0.06, 0.25, 0.30]
#: Part of a group's documents that the estimate rests on.
CORE = 0.75
#: Smaller groups are pooled by language.
LEAST_GROUP = 200
#: Standard deviations of a normal variable as rare as a document at the limit.
LIMIT_SD = 6.0
#: Steps end when no determinant changes by more than this, relatively, or after so many.
SETTLED, MOST_STEPS = 0.01, 12


def _repeated(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which keys occur elsewhere too, or only those that occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text: words, their code points, symbols, repeated lines and words in repeated windows."""
    words = Words(texts)
    data, bounds = words.data, words.bounds
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(texts)), words.counts())

    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) >= WINDOW_WORDS:
        n = len(hashes) - WINDOW_WORDS + 1
        windows = mix(owner[:n].astype(np.uint64))
        for i in range(WINDOW_WORDS):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        inside = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1 :])
        found = inside[_repeated(windows[inside])]
        covered[found] += 1
        covered[found + WINDOW_WORDS] -= 1

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1)) if len(line_ends) else line_ends
    of_text = np.searchsorted(bounds, line_starts, side="right") - 1
    worded = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    lines = span_hashes(data, line_starts, line_ends) ^ mix(of_text.astype(np.uint64) + np.uint64(1))
    dup = np.zeros(len(lines), dtype=bool)
    dup[worded] = _repeated(lines[worded], later_only=True)

    per_line = np.searchsorted(line_starts, bounds)
    return {
        "n_words": words.counts(),
        "word_chars": sums_by_text(~SPACE[data] & (data & 0xC0 != 0x80), bounds),
        "n_symbols": sums_by_text(SYMBOL[data], bounds),
        "n_dup_lines": sums_by_text(dup, per_line),
        "n_repeat_words": sums_by_text(np.cumsum(covered)[:-1] > 0, words.first),
        "n_lines": sums_by_text(worded, per_line),
        "n_capitals": sums_by_text(CAPITAL[data], bounds),
    }


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``__counts`` of ``COUNTS``; a null text has none of anything."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, COUNTED_BYTES):
            counts = text_counts(text_bytes(batch[text_col]))
            struct = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, "__counts"])

    kind = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in COUNTS])
    return docs.mapInArrow(scan, docs.withColumn("__counts", kind).schema)


def _count(name: str) -> Column:
    return F.col(f"__counts.{name}")


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (_count("n_words") < min_words) | (100 * _count("n_repeat_words") > max_repeat_percent * _count("n_words"))


def _figures() -> list[Column]:
    def share(part: str, whole: str) -> Column:
        return F.sqrt(_count(part) / F.greatest(_count(whole), F.lit(1)))

    length = F.log(F.greatest(_count("word_chars"), F.lit(1)) / F.greatest(_count("n_words"), F.lit(1)))
    shares = [share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")]
    return [x.alias(name) for x, name in zip([length, *shares], FIGURES)]


PAIRS = list(combinations_with_replacement(range(len(FIGURES)), 2))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``FIGURES`` from the row's ``centre`` by its ``inverse`` (upper triangle)."""
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FIGURES)]
    return sum((F.col("inverse")[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _inverted(groups: DataFrame) -> DataFrame:
    """``group, centre, inverse, spread`` from ``group, centre, covariance`` (upper triangles)."""

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, cols = np.array(PAIRS).T
        for frame in frames:
            if frame.empty:
                continue
            full = np.zeros((len(frame), len(FIGURES), len(FIGURES)))
            full[:, rows, cols] = full[:, cols, rows] = np.stack(frame["covariance"])
            full += np.diag(np.square(FLOORS))
            frame["inverse"] = list(np.linalg.inv(full)[:, rows, cols])
            frame["spread"] = np.linalg.slogdet(full)[1]
            yield frame[["group", "centre", "inverse", "spread"]]

    return groups.mapInPandas(invert, "group string, centre array<double>, inverse array<double>, spread double")


def _groups(lang: Column, source: Column) -> tuple[Column, Column]:
    """Names of a document's group and of its language's pool; null is a value of its own."""
    return F.to_json(F.struct(lang.alias("lang"), source.alias("source"))), F.to_json(F.struct(lang.alias("pool")))


def fit(counted: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``group, centre, inverse, far``: each group's estimate and the squared distance beyond which documents are odd.

    ``counted`` comes from ``with_counts``. Documents that fail the fixed
    rules take no part. A group is a language and source with ``LEAST_GROUP``
    documents or more; there is also one for each language as a whole.
    """
    own, pool = _groups(F.col(lang_col), F.col(source_col))
    rows = counted.where(~base_failed()).select(F.explode(F.array(own, pool)).alias("group"), *_figures())
    rows = stored(rows, "quality-figures")
    start = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(f, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f) for f in FIGURES]
    ).where((F.col("n") >= LEAST_GROUP) | F.col("group").startswith('{"pool"') | (F.col("group") == "{}"))
    quartiles = [F.pow((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(2)) if i == j else F.lit(0.0) for i, j in PAIRS for f in [FIGURES[i]]]
    groups = stored(_inverted(start.select("group", F.array(*[F.col(f)[1] for f in FIGURES]).alias("centre"), F.array(*quartiles).alias("covariance"))), "quality-groups")
    for _ in range(MOST_STEPS):
        placed = skew_join(rows, groups, "group").withColumn("distance", _distance())
        reach = placed.groupBy("group").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(10000)).alias("reach"))
        core = skew_join(placed, reach, "group").where("distance <= reach")
        sums = core.groupBy("group").agg(
            F.array(*[F.avg(f) for f in FIGURES]).alias("centre"),
            F.array(*[F.avg(F.col(FIGURES[i]) * F.col(FIGURES[j])) for i, j in PAIRS]).alias("squares"),
        )
        covariance = F.array(*[F.col("squares")[k] - F.col("centre")[i] * F.col("centre")[j] for k, (i, j) in enumerate(PAIRS)])
        after = stored(_inverted(sums.select("group", "centre", covariance.alias("covariance"))), "quality-groups")
        change = after.alias("a").join(groups.alias("b"), "group").agg(F.max(F.abs(F.col("a.spread") - F.col("b.spread")))).first()[0]
        groups = after
        if change is None or change <= SETTLED:
            break
    middle = skew_join(rows, groups, "group").groupBy("group").agg(F.percentile_approx(_distance(), 0.5).alias("middle"))
    return stored(
        groups.join(middle, "group").select(
            "group", "centre", "inverse", (F.greatest("middle", F.lit(_chi_square(0.0) * 0.5)) * (_chi_square(LIMIT_SD) / _chi_square(0.0))).alias("far")
        ),
        "quality-limits",
    )


def _chi_square(sd: float) -> float:
    """Chi-square quantile with a degree for each figure, by Wilson and Hilferty's normal approximation."""
    n = len(FIGURES)
    return n * (1 - 2 / (9 * n) + sd * sqrt(2 / (9 * n))) ** 3


def judged(counted: DataFrame, limits: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``counted`` with boolean ``__kept``: neither failing the fixed rules nor an outlier of its group."""
    own, pool = _groups(F.col(lang_col), F.col(source_col))
    sides = [(own, "__own"), (pool, "__pool")]
    placed = counted.withColumns({f"__{f}": x for f, x in zip(FIGURES, _figures())})
    for name, label in sides:
        side = limits.select(F.col("group").alias(label), F.struct("centre", "inverse", "far").alias(f"{label}_limit"))
        placed = skew_join(placed.withColumn(label, name), side, label, "left")
    limit = F.coalesce("__own_limit", "__pool_limit")
    off = [F.col(f"__{f}") - limit["centre"][i] for i, f in enumerate(FIGURES)]
    distance = sum((limit["inverse"][k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))
    kept = ~base_failed() & F.coalesce(distance <= limit["far"], F.lit(True))
    return placed.select(*counted.columns, kept.alias("__kept"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` of every document.

    A null text counts as empty and fails for want of words. Null languages
    and sources form groups of their own. Repeated rows count as often as they
    occur. Columns that aren't named are not read.
    """
    needed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    counted = stored(with_counts(needed).drop("text"), "quality-counts")
    return judged(counted, fit(counted)).select(
        F.col("id").alias(id_col), *[_count(c).alias(c) for c in COUNTS[:5]], base_failed().alias("base_failed"), F.col("__kept").alias("kept")
    )


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Texts are counted twice, for the estimates and for the verdicts, so that
    they needn't be shuffled. Needs no id.
    """
    counted = with_counts(docs, text_col)
    figures = stored(counted.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), "__counts"), "quality-counts")
    return judged(counted, fit(figures), lang_col, source_col).where("__kept").select(docs.columns)
