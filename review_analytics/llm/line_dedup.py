"""Lines that many documents share, removed from all of them.

Distinct lines are counted in Spark by a 128-bit hash. Those that occur in
more than one document go into an index of shards, each a minimal perfect hash
(in the manner of Limasset et al., "Fast and Scalable Minimal Perfect Hashing
for Massive Key Sets", 2017) over an array of fingerprints and one of counts.
Workers map the shards into memory and look up their documents' lines, so
texts are neither exploded into lines nor joined with them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.arrays import map_arrays, save_arrays
from review_analytics.llm.text import mix, slices, text_bytes
from review_analytics.workdir import new_run_dir, stored

#: Lines in one shard of the index, about; 13 bytes each.
SHARD_LINES = 1 << 20
#: Distinct lines that a task counts before it hands them on.
HELD_LINES = 200_000


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: no white space around them, A-Z in lower case."""
    return line.strip().lower()


def _codes(keys: list[bytes]) -> np.ndarray:
    """An array of two unsigned 64-bit hashes for each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype="<u8").reshape(-1, 2)


def line_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """``high, low, n_docs``: for each distinct line's hash, the documents that have it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            codes = _codes(list(held)).view("<i8")
            counts = np.fromiter(held.values(), np.int64, len(held))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(codes[:, 0]), pa.array(codes[:, 1]), pa.array(counts)], ["high", "low", "n"])

        for batch in slices(batches, "text"):
            for text in text_bytes(batch["text"]):
                keys = {line_key(line) for line in text.split(b"\n")}
                held.update(k for k in keys if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars))
                if len(held) >= HELD_LINES:
                    yield rows()
        if held:
            yield rows()

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(scan, "high bigint, low bigint, n bigint")
    return counted.groupBy("high", "low").agg(F.sum("n").alias("n_docs"))


def _slot(codes: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(codes[:, 0] ^ mix(codes[:, 1] + np.uint64(level))) % np.uint64(size)


def perfect_hash(codes: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Bit levels that give each of the distinct ``codes`` a number of its own from 0, and those numbers.

    At each level a key takes the slot that no other key hashes to; keys that
    meet go on to the next level. A key's number is the count of taken slots
    before its own.
    """
    numbers = np.empty(len(codes), dtype=np.int64)
    left, sizes, words, taken = np.arange(len(codes)), [], [], 0
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        slots = _slot(codes[left], len(sizes), size)
        alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
        settled = alone[slots]
        numbers[left[settled]] = taken + np.cumsum(alone)[slots[settled]] - 1
        taken += int(settled.sum())
        left = left[~settled]
        sizes.append(size)
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
    bits = np.concatenate([*words, np.zeros(0, "<u8")])
    before = np.zeros(len(bits) + 1, dtype=np.int64)
    np.cumsum(np.bitwise_count(bits), out=before[1:])
    return {"sizes": np.array(sizes, dtype=np.int64), "bits": bits, "before": before}, numbers


def look_up(index: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Each code's number under ``perfect_hash``; -1, or any number, for codes that it wasn't built from."""
    numbers = np.full(len(codes), -1, dtype=np.int64)
    left, offset = np.arange(len(codes)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        slots = _slot(codes[left], level, size).astype(np.int64)
        word, bit = offset + (slots >> 6), (slots & 63).astype(np.uint64)
        bits = index["bits"][word]
        hit = (bits >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        numbers[left[hit]] = (index["before"][word] + below)[hit]
        left = left[~hit]
        offset += size >> 6
        if not len(left):
            break
    return numbers


def build_index(counts: DataFrame) -> list[str]:
    """Files of the index over ``counts``, by shard; a line belongs to shard ``high`` modulo their number."""
    repeated = stored(counts.where("n_docs > 1"), "repeated-lines")
    shards = repeated.count() // SHARD_LINES + 1
    folder = new_run_dir(counts.sparkSession, "line-index")

    def build(rows: pa.Table) -> pa.Table:
        codes = np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view("<u8")
        index, numbers = perfect_hash(codes)
        prints, n_docs = np.empty(len(codes), "<u8"), np.empty(len(codes), np.uint32)
        prints[numbers] = codes[:, 1]
        n_docs[numbers] = np.minimum(rows["n_docs"].to_numpy(), 0xFFFFFFFF)
        path = save_arrays(folder, index | {"prints": prints, "n_docs": n_docs})
        return pa.table({"shard": rows["shard"].slice(0, 1), "path": [path]})

    built = (
        repeated.withColumn("shard", F.pmod("high", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(build, "shard bigint, path string")
        .collect()
    )
    paths = {r["shard"]: r["path"] for r in built}
    return [paths.get(i, "") for i in range(shards)]


def documents_with(index: list[str], keys: list[bytes]) -> np.ndarray:
    """How many documents have each line; 0 where it is one at most."""
    codes = _codes(keys)
    found = np.zeros(len(keys), dtype=np.int64)
    shard = codes[:, 0].view("<i8") % len(index)
    for i in np.unique(shard).tolist():
        if index[i]:
            own = np.flatnonzero(shard == i)
            arrays = map_arrays(index[i])
            numbers = look_up(arrays, codes[own])
            same = (numbers >= 0) & (arrays["prints"][numbers] == codes[own, 1])
            found[own[same]] = arrays["n_docs"][numbers[same]]
    return found


def drop_shared_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share, and with ``n_lines, n_dropped``.

    Lines are compared without the white space around them and with A-Z in
    lower case. Those of fewer than ``min_chars`` characters always stay. A
    row is a document, so a repeated row counts twice. A null text stays null
    and counts as one empty line; a text that loses every line is empty. The
    columns ``n_lines`` (before dropping) and ``n_dropped`` replace any of
    those names; all others pass through.
    """
    index = build_index(line_counts(docs, text_col, min_chars))
    rest = docs.drop("n_lines", "n_dropped")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = [t.split(b"\n") for t in text_bytes(batch[text_col])]
            keys = [line_key(line) for lines in texts for line in lines]
            shared = documents_with(index, keys) >= min_docs
            ends = np.cumsum([len(lines) for lines in texts])
            kept, dropped = [], []
            for lines, end in zip(texts, ends.tolist()):
                out = shared[end - len(lines) : end]
                dropped.append(int(out.sum()))
                kept.append(b"\n".join([x for x, gone in zip(lines, out.tolist()) if not gone]) if dropped[-1] else b"\n".join(lines))
            text = pa.array(kept, pa.binary()).cast(batch[text_col].type)
            text = pc.if_else(batch[text_col].is_valid(), text, None)
            columns = [text if name == text_col else batch[name] for name in batch.schema.names]
            lengths = pa.array([len(lines) for lines in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, lengths, pa.array(dropped, pa.int64())], [*batch.schema.names, "n_lines", "n_dropped"])

    schema = F.lit(0).cast("bigint")
    return rest.mapInArrow(clean, rest.withColumn("n_lines", schema).withColumn("n_dropped", schema).schema)


def line_dedup_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``<id_col>, n_lines, n_dropped, kept_sha256`` for every document: what ``drop_shared_lines`` leaves of it."""
    cleaned = drop_shared_lines(docs.select(id_col, text_col), text_col, **settings)
    return cleaned.select(id_col, "n_lines", "n_dropped", F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("kept_sha256"))
