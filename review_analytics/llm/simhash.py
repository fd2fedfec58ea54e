"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A fingerprint has 64 bits; near copies differ in few. Cut it into eight
segments of eight bits, laid in a ring. If two fingerprints differ in ``t``
bits at most, some segment starts a chain whose first ``k`` segments differ in
``k * t / 8`` bits at most, for every ``k`` (Qin and Xiao, "Pigeonring: A
Principle for Faster Thresholded Similarity Search", 2018). The whole numbers
below those budgets say which segments of the chain must be equal: for three
bits the first two, and two of the next three. So pairs meet on 32 equal bits,
and the longer chains are checked before the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from review_analytics.llm.text import slices, text_bytes
from review_analytics.operators.graph import connected_components
from review_analytics.operators.joins import skew_join
from review_analytics.workdir import stored

SEGMENTS = 8
SEGMENT_BITS = 8
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text in UTF-8: each bit is the majority over its shingles' XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fp``: every document's fingerprint; a null or wordless text has zero."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, fp bigint")


def chain_keys(max_bits: int) -> list[tuple[int, tuple[int, ...]]]:
    """For each chain start, the sets of segments of which one must be wholly equal.

    A chain is equal where its budget is below one bit; where it is below two,
    one further segment at most may differ, so every choice of it is a set.
    """
    if not 1 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 1 and {SEGMENTS - 1}")
    equal = ceil(SEGMENTS / max_bits) - 1
    reach = min(SEGMENTS, ceil(2 * SEGMENTS / max_bits) - 1)
    return [
        (start, tuple((start + k) % SEGMENTS for k in range(reach) if k != other))
        for start in range(SEGMENTS)
        for other in range(equal, reach)
    ]


def _bits(value: Column, segment: int) -> Column:
    return F.shiftrightunsigned(value, SEGMENT_BITS * segment).bitwiseAND(F.lit(255))


def _chain_holds(difference: Column, start: Column, max_bits: int) -> Column:
    """Whether the chain from ``start`` keeps within its budget at every length."""
    by = start * SEGMENT_BITS
    turned = F.call_function("shiftrightunsigned", difference, by).bitwiseOR(
        F.call_function("shiftleft", difference, F.lit(64) - by)
    )
    holds = F.lit(True)
    for length in range(1, SEGMENTS):
        budget = length * max_bits // SEGMENTS
        if (length + 1) * max_bits // SEGMENTS > budget:  # a longer chain with the same budget says more
            mask = (1 << (SEGMENT_BITS * length)) - 1
            holds = holds & (F.bit_count(turned.bitwiseAND(F.lit(mask))) <= budget)
    return holds & (F.bit_count(difference) <= max_bits)


def _grouped(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``fp, part``: the smallest fingerprint that each one is linked with."""
    linked = connected_components(nodes.select("fp"), edges, "fp")
    return linked.select("fp", F.col("component").alias("part"))


def link_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """``fp, part``: groups of fingerprints linked by distances up to ``max_bits``.

    ``distinct`` has each fingerprint ``fp`` once. In a group of thousands of
    near copies nearly all pairs are links, yet a few tell who belongs
    together. So each fingerprint is first linked with its next neighbour
    in finer buckets. Then only buckets that still hold several groups are
    searched for pairs, and only for pairs between groups. No link between
    groups is lost, and none inside a group is written out.
    """
    buckets = [
        F.struct(
            F.lit(start).alias("start"),
            sum((F.shiftleft(_bits(F.col("fp"), s), SEGMENT_BITS * i) for i, s in enumerate(equal)), F.lit(n << 56)).alias("key"),
        )
        for n, (start, equal) in enumerate(chain_keys(max_bits))
    ]
    keyed = stored(distinct.select("fp", F.inline(F.array(*buckets))), "fingerprint-buckets")

    finer = _bits(F.col("fp"), 0).bitwiseXOR(_bits(F.col("fp"), 4))
    following = F.lead("fp").over(Window.partitionBy("key", finer).orderBy("fp"))
    chained = keyed.select(F.col("fp").alias("src"), following.alias("dst")).where(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    )
    first = stored(_grouped(distinct, chained), "fingerprint-groups")

    parts = skew_join(keyed, first, "fp")
    open_keys = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    open_keys = open_keys.where("low < high").select("key")
    several = stored(skew_join(parts, open_keys, "key"), "fingerprint-open-buckets")
    a, b = several.alias("a"), several.alias("b")
    difference = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    across = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.part") < F.col("b.part"))
        & _chain_holds(difference, F.col("a.start"), max_bits),
    ).select(F.col("a.part").alias("src"), F.col("b.part").alias("dst"))
    roots = first.select(F.col("part").alias("fp")).distinct()
    merged = _grouped(roots, across).select(F.col("fp").alias("part"), F.col("part").alias("whole"))
    return skew_join(first, merged, "part").select("fp", F.col("whole").alias("part"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``<id_col>, fingerprint, component_id, n_copies`` for every document.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest id reachable over links and
    ``n_copies`` the number of documents with the same fingerprint. Texts
    without words (null, empty, blank) have fingerprint zero and are linked
    like any other. Repeated rows stay, each with its result. Null ids get a
    row but never name a component. Other columns are not read.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(
        marked.groupBy("fp").agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("n_copies")), "distinct-fingerprints"
    )
    linked = skew_join(link_fingerprints(distinct, max_bits), distinct, "fp")
    named = linked.groupBy("part").agg(F.min("smallest").alias("component_id"))
    by_fp = skew_join(linked, named, "part").select("fp", "component_id", "n_copies")
    return skew_join(marked, by_fp, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
        "n_copies",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    A document is an id with a text: repeated rows of the kept one all stay,
    and an id's other texts are judged on their own. Rows without an id stay.
    """
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()).select(document.alias("doc"), text_col), "doc", text_col, shingle_words, max_bits)
    copies = found.where("doc != component_id").select(F.col("doc.id").alias("__copy"), F.col("doc.text").alias("__text")).distinct()
    same = (F.col(id_col) == F.col("__copy")) & (F.xxhash64(text_col) == F.col("__text"))
    return docs.join(copies, same, "left_anti")
