"""Near-duplicate documents by the overlap of their word shingles, found with MinHash bands.

Documents with equal shingle sets are one node. Nodes meet where a band of
their MinHash values is equal. Four bits of every value are kept to compare
them; two sets of Jaccard similarity J agree there with probability
J + (1 - J) / 16. Values are compared a batch at a time, and a pair is dropped
as soon as the posterior probability that it is similar enough falls below a
chosen one (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search", 2012). The rest are checked on full sets.

In a group of thousands of near copies nearly all pairs are links, yet a few
tell who belongs together. So each bucket is searched breadth first: a node is
compared with those that nothing has reached yet. The more copies a corpus
has, the more different buckets does each of them share. Therefore a node's full
set first goes to one bucket only, the fullest. It goes to another one only if
the values there leave it a possible link into a group that it isn't in yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from review_analytics.llm.text import Words, mix, slices, text_bytes
from review_analytics.operators.graph import connected_components
from review_analytics.operators.joins import skew_join
from review_analytics.workdir import stored

#: MinHash values of a set, and how many of them form a band.
VALUES, BAND_VALUES, BANDS = 256, 5, 32
#: Values compared before each decision, and the bits kept of each.
BATCH_VALUES, KEPT_BITS = 64, 4
#: Nodes of a bucket that are compared in one go; fuller buckets are cut, and every two of their blocks compared.
FULL = 8000
#: Nodes that every executor may hold to pick their texts; more are joined with all texts by a shuffle.
BROADCAST_NODES = 3_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 63, (VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, (VALUES, 1), dtype=np.uint64)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct two-word shingles; of its word, where it has only one."""
    words = Words(texts, lower=True)
    single = words.hashes()
    pairs = mix(single[:-1] ^ mix(single[1:]))
    return [
        np.unique(pairs[start : end - 1] if end - start > 1 else single[start:end])
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist())
    ]


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The set's ``VALUES`` MinHash values."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 1 << 11):
        np.minimum(least, (hashes[i : i + (1 << 11)] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the values."""
    bands = values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys ^ column)
    return keys


def _packed(values: np.ndarray) -> np.ndarray:
    """For each batch of values ``KEPT_BITS`` numbers, one for each bit that is kept of them."""
    bits = mix(values).reshape(-1, 1, BATCH_VALUES) >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None]
    return np.packbits((bits & np.uint64(1)).astype(np.uint8), axis=-1).reshape(-1).view("<u8")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype("<u8").view("<i8")))


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, n, set_id, bits, keys``: size and digest of each document's set, its bits and band keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(text_bytes(batch["text"]))
            values = [min_hashes(s) if len(s) else s for s in sets]
            bits = [_packed(v) for v in values]
            columns = [
                batch["id"],
                batch["text"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                _lists(bits),
                _lists([band_keys(v) if len(v) else v for v in values]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n", "set_id", "bits", "keys"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, text string, n bigint, set_id binary, bits array<bigint>, keys array<bigint>")


def least_matches(similarity: float, miss: float) -> list[int]:
    """Equal values that a pair needs after each batch to stay a candidate.

    With fewer, the posterior probability of ``similarity`` or more is below
    ``miss``, all similarities being equally likely beforehand.
    """
    agree = np.linspace(1 / 16, 1, 20_001)[1:-1]
    enough = agree >= similarity + (1 - similarity) / 16
    needed = []
    for n in range(BATCH_VALUES, VALUES + 1, BATCH_VALUES):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(agree) + (n - m) * np.log1p(-agree)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = weight[:, enough].sum(axis=1) / weight.sum(axis=1)
        needed.append(int(np.argmax(posterior >= miss)))
    return needed


def _with_sets(met: DataFrame) -> DataFrame:
    """The nodes with the hashes of their shingles, ``shingles``, instead of their text."""
    kept = met.drop("text").schema
    names = kept.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = [*(batch[c] for c in names), _lists(shingle_sets(text_bytes(batch["text"])))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "shingles"])

    return met.select(*names, "text").mapInArrow(scan, StructType([*kept, StructField("shingles", ArrayType(LongType()))]))


def _buckets(nodes: DataFrame) -> DataFrame:
    """``key, node, size``: the buckets of two nodes or more; of those with the same nodes, the one of the first band."""
    keyed = nodes.select("node", F.posexplode("keys").alias("band", "key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(skew_join(keyed, shared, "key").select("key", "band", "node", "size"), "buckets")
    digests = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"digest_{salt}") for salt in (1, 2)]
    alike = members.groupBy("key", "band", "size").agg(*digests).groupBy("size", "digest_1", "digest_2")
    return skew_join(members.select("key", "node", "size"), alike.agg(F.min_by("key", "band").alias("key")).select("key"), "key")


def _groups(batches: Iterator[pa.RecordBatch], *by: str) -> Iterator[pa.RecordBatch]:
    """The sorted rows in one batch for each value of the columns."""
    rest = None
    for batch in batches:
        rows = pa.concat_batches([rest, batch]) if rest else batch
        if rows.num_rows:
            new = np.logical_or.reduce([np.diff(rows[c].to_numpy()) != 0 for c in by])
            starts = [0, *(np.flatnonzero(new) + 1).tolist()]
            for start, end in zip(starts, starts[1:]):
                yield rows.slice(start, end - start)
            rest = rows.slice(starts[-1])
    if rest:
        yield rest


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().view("<u8").reshape(len(column), -1)


def _alike(near: np.ndarray, i: int, n: np.ndarray, bits: np.ndarray, percent: int, needed: list[int]) -> np.ndarray:
    """Those of the places ``near`` whose size and values allow a link with the row ``i``."""
    near = near[100 * np.minimum(n[near], n[i]) >= percent * np.maximum(n[near], n[i])]
    equal = np.zeros(len(near), dtype=np.int64)
    for batch, least in enumerate(needed):
        part = slice(batch * KEPT_BITS, (batch + 1) * KEPT_BITS)
        equal += BATCH_VALUES - np.bitwise_count(np.bitwise_or.reduce(bits[near, part] ^ bits[i, part], axis=1))
        near, equal = near[equal >= least], equal[equal >= least]
    return near


def _earlier_keys(bucket: pa.RecordBatch) -> np.ndarray:
    """The rows' keys of the bands before the bucket's own."""
    keys = _matrix(bucket["keys"])
    return keys[:, : int(np.argmax(keys[0] == bucket["key"][:1].to_numpy().view("<u8")))]


def open_rows(bucket: pa.RecordBatch, percent: int, needed: list[int]) -> np.ndarray:
    """Which rows may be linked with one of another part, leaving out pairs that share an earlier band."""
    n, bits, keys, part = bucket["n"].to_numpy(), _matrix(bucket["bits"]), _earlier_keys(bucket), bucket["part"].to_numpy()
    found = np.zeros(len(n), dtype=bool)
    for i in range(len(n)):
        if not found[i]:
            near = _alike(np.flatnonzero(part != part[i]), i, n, bits, percent, needed)
            near = near[~(keys[near] == keys[i]).any(axis=1)]
            found[near] = True
            found[i] = len(near) > 0
    return found


def bucket_links(bucket: pa.RecordBatch, percent: int, needed: list[int], alone: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked rows that connect all rows of the bucket that links connect.

    Two rows that also share an earlier band are left to that band's bucket,
    unless this one is searched ``alone``.
    """
    n, bits, keys = bucket["n"].to_numpy(), _matrix(bucket["bits"]), _earlier_keys(bucket)[:, : 0 if alone else None]
    distinct, shingles = np.unique(bucket["shingles"].flatten().to_numpy(), return_inverse=True)
    starts, own = np.cumsum(n) - n, np.zeros(len(distinct), dtype=bool)
    left, reached, links = np.arange(len(n)), [], []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        i = reached.pop()
        near = _alike(left, i, n, bits, percent, needed)
        near = near[~(keys[near] == keys[i]).any(axis=1)]
        if not len(near):
            continue
        mine = shingles[starts[i] : starts[i] + n[i]]
        own[mine] = True
        before = np.cumsum(n[near]) - n[near]
        places = np.repeat(starts[near] - before, n[near]) + np.arange(n[near].sum())
        common = np.add.reduceat(own[shingles[places]], before, dtype=np.int64)
        own[mine] = False
        found = near[100 * common >= percent * (n[near] + n[i] - common)]
        links.append((np.full(len(found), i), found))
        reached.extend(found.tolist())
        left = np.setdiff1d(left, found, assume_unique=True)
    a, b = zip(*links) if links else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(a), np.concatenate(b)


def _by_cell(sides: DataFrame) -> DataFrame:
    return sides.repartition("key", "cell").sortWithinPartitions("key", "cell")


def _search(sides: DataFrame, percent: int, needed: list[int], alone: bool = False) -> DataFrame:
    """``src, dst``: links that connect the nodes of each ``key`` and ``cell``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _groups(batches, "key", "cell"):
            a, b = bucket_links(bucket, percent, needed, alone)
            if len(a):
                yield pa.RecordBatch.from_arrays([bucket["node"].take(pa.array(x)) for x in (a, b)], ["src", "dst"])

    sides = sides.select("key", "cell", "node", "n", "bits", "keys", "shingles")
    return stored(_by_cell(sides).mapInArrow(scan, "src bigint, dst bigint"), "links")


def _open_cells(cells: DataFrame, values: DataFrame, percent: int, needed: list[int]) -> DataFrame:
    """``key, cell, node``: the rows of ``cells`` that may be linked with one of another part there."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _groups(batches, "key", "cell"):
            found = pa.array(open_rows(bucket, percent, needed))
            yield pa.RecordBatch.from_arrays([bucket[c].filter(found) for c in ("key", "cell", "node")], ["key", "cell", "node"])

    placed = skew_join(cells, values, "node")
    several = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = skew_join(placed, several.select("key"), "key").select("key", "cell", "node", "part", "n", "bits", "keys")
    return stored(_by_cell(placed).mapInArrow(scan, "key bigint, cell bigint, node bigint"), "open-cells")


def _picked(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` joined with the nodes, which every executor gets if they are few."""
    return rows.join(F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes, "node")


def _link_nodes(nodes: DataFrame, texts: DataFrame, percent: int, miss: float) -> DataFrame:
    """``node, part``: the smallest node that each one is linked with, directly or through others."""
    needed = least_matches(percent / 100, miss)
    members = stored(_buckets(nodes), "compared-buckets")
    met = members.groupBy("node").agg(F.max(F.struct("size", "key")).alias("fullest"))
    met = stored(met.select("node", "fullest.*"), "nodes-in-buckets")
    sets = stored(_with_sets(_picked(texts, met).select("node", "n", "bits", "keys", "key", "size", "text")), "full-sets")
    blocks, dealt = F.ceil(F.col("size") / FULL), F.xxhash64("node")
    first = _search(sets.withColumn("cell", F.pmod(dealt, blocks)), percent, needed, alone=True)
    parts = connected_components(met, first, "node").select("node", F.col("component").alias("part"))
    # Every two blocks of a bucket share a cell; a bucket of one block is one cell.
    blocked = members.withColumn("blocks", blocks).withColumn("block", F.pmod(dealt, "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("blocks") - 2, F.lit(0)))).alias("other")
    cells = blocked.select("key", "node", "block", "blocks", other)
    other = F.col("other") + F.when((F.col("other") >= F.col("block")) & (F.col("blocks") > 1), 1).otherwise(0)
    cell = F.least("block", other) * F.col("blocks") + F.greatest("block", other)
    values = stored(skew_join(sets.select("node", "n", "bits", "keys"), parts, "node"), "values")
    left = _open_cells(cells.select("key", "node", cell.alias("cell")), values, percent, needed)
    sides = skew_join(left, _picked(sets.drop("key", "size"), stored(left.select("node").distinct(), "open-nodes")), "node")
    linked = connected_components(met, first.unionByName(_search(sides, percent, needed)), "node")
    linked = linked.select("node", F.col("component").alias("part"))
    return nodes.select("node").join(linked, "node", "left").select("node", F.coalesce("part", "node").alias("part"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, miss: float = 1e-4
) -> DataFrame:
    """``<id_col>, n_shingles, component_id, kept`` for every document.

    A document's set are its distinct two-word shingles, A-Z in lower case; a
    text of one word has that word. Documents are linked when their sets'
    intersection has ``percent`` or more of their union, and ``component_id``
    is the smallest id reachable over links. ``kept`` marks the documents of
    that id. Texts without words (null, empty, blank) have no shingles and are
    linked with nothing. Repeated rows stay, each with its result. A null id
    gets a row but names no component; it is kept where no id is in reach.
    Other columns are not read.

    Links are confirmed on full sets. One is missed only if no band is equal,
    which for a pair at 80 % has a chance of 3 in a million, or if its
    values speak against it more strongly than ``miss``.
    """
    marked = stored(signatures(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "shingle-signatures")
    distinct = marked.where("n > 0").groupBy("set_id").agg(F.min("row").alias("node"), F.min("id").alias("smallest"))
    distinct = stored(distinct, "shingle-sets")
    firsts = marked.withColumnRenamed("row", "node")
    nodes = stored(firsts.select("node", "keys").join(distinct.select("node"), "node", "left_semi"), "nodes")
    linked = _link_nodes(nodes, firsts, percent, miss)
    grouped = skew_join(linked, distinct, "node")
    named = grouped.groupBy("part").agg(F.min("smallest").alias("component_id"))
    by_set = skew_join(grouped, named, "part").select("set_id", "component_id")
    found = skew_join(marked.select("id", "n", "set_id"), by_set, "set_id", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
