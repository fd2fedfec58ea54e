"""Benchmark passages in documents, exact or slightly changed, by q-gram filtering.

If a passage of n bytes lies in a document with k edits at most, the two share
n + 1 - q * (k + 1) q-grams or more (the q-gram lemma), and these lie on
diagonals, document position less passage position, that are at most k apart.
So shared q-grams are counted in overlapping bands of diagonals. Bands that
reach the bound are aligned within the band to find the least number of edits.

Texts are compared with A-Z in lower case and each run of white space as one
space. Longer benchmark texts are cut into overlapping passages, so that a
part of one is found too: any verbatim part of ``PASSAGE_BYTES + PASSAGE_STEP``
bytes holds a whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.text import LOWER, SPACE, slices, text_bytes

Q = 8
#: Passages have this many bytes at most, and begin so many apart.
PASSAGE_BYTES, PASSAGE_STEP = 96, 24
#: Shorter benchmark texts could stand in any document by chance.
LEAST_BYTES = 32
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.08
#: Distance between the starts of bands, more than any passage's edits; bands are twice as wide.
BAND = 16
#: Up to so many strips of diagonals, in all and for each shared q-gram, are counted in an array, more by sorting.
DENSE_STRIPS, STRIPS_A_HIT = 1 << 21, 16
#: Benchmark text that one pass over the documents looks for; more takes several passes.
BLOCK_BENCHMARK_BYTES = 8 << 20


def plain(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text as it is compared, and where each of its bytes stands in the original."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = SPACE[data]
    kept = np.flatnonzero(~(space & np.append(False, space[:-1]))) if len(data) else np.zeros(0, np.int64)
    return np.where(space[kept], 32, LOWER[data[kept]]).astype(np.uint8), kept


def _grams(data: np.ndarray) -> np.ndarray:
    """Every q-gram of the bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, dtype="<u8")
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, Q)).view("<u8").ravel()


def _spot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


class Match(NamedTuple):
    """A passage of benchmark text ``item`` in text ``text``, from byte ``start`` to ``end``."""

    text: int
    item: int
    start: int
    end: int
    edits: int


class Passages:
    """Benchmark texts ready to be looked for."""

    def __init__(self, items: list[bytes]):
        self.items: list[int] = []
        self.data: list[np.ndarray] = []
        for i, text in enumerate(items):
            data, _ = plain(text.strip())
            if len(data) < LEAST_BYTES:
                continue
            last = max(0, len(data) - PASSAGE_BYTES)
            for start in [*range(0, last, PASSAGE_STEP), last]:
                self.items.append(i)
                self.data.append(data[start : start + PASSAGE_BYTES])
        grams = [_grams(d) for d in self.data]
        every = np.concatenate([*grams, np.zeros(0, "<u8")])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])[order]
        self.present = np.zeros(1 << 22, dtype=bool)
        self.present[_spot(self.grams)] = True
        length = np.array([len(d) for d in self.data], dtype=np.int64)
        self.edits = (length * EDIT_RATE).astype(np.int64)
        self.bound = length + 1 - Q * (self.edits + 1)

    def _close(self, at: np.ndarray) -> np.ndarray:
        """The places that lie in some stretch, as long as a passage with its edits, with enough places for any passage."""
        least = int(self.bound.min())
        if len(at) < least:
            return at[:0]
        begins = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] < PASSAGE_BYTES + BAND)
        change = np.zeros(len(at) + 1, dtype=np.int64)
        change[begins] += 1
        change[begins + least] -= 1
        return at[np.cumsum(change)[:-1] > 0]

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, and the first diagonals of the bands in which they share enough q-grams with ``data``."""
        grams = _grams(data)
        at = self._close(np.flatnonzero(self.present[_spot(grams)]))
        if not len(at):
            return at, at
        low = np.searchsorted(self.grams, grams[at])
        hit = low < len(self.grams)
        at, low = at[hit], low[hit]
        hit = self.grams[low] == grams[at]
        at, low = at[hit], low[hit]
        times = np.searchsorted(self.grams, grams[at], side="right") - low
        found = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
        owner = self.owner[found]
        diagonal = np.repeat(at, times) - self.place[found] + PASSAGE_BYTES
        bands = (len(data) + 2 * PASSAGE_BYTES) // BAND + 2
        band = owner * bands + diagonal // BAND + 1
        # A band is two neighbouring strips wide.
        if len(self.bound) * bands <= min(DENSE_STRIPS, STRIPS_A_HIT * len(band)):
            shared = np.bincount(band, minlength=len(self.bound) * bands + 1)
            total = shared[:-1] + shared[1:]
            both = np.flatnonzero(total >= self.bound.min())
            total = total[both]
        else:
            keys, shared = np.unique(band, return_counts=True)
            both = np.unique(np.concatenate([keys, keys - 1]))
            shared = np.append(shared, 0)
            keys = np.append(keys, np.iinfo(np.int64).max)
            total = sum(np.where(keys[i] == k, shared[i], 0) for k in (both, both + 1) for i in [np.searchsorted(keys, k)])
        enough = both[total >= self.bound[np.clip(both // bands, 0, len(self.bound) - 1)]]
        return enough // bands, (enough % bands - 1) * BAND - PASSAGE_BYTES

    def align(self, data: np.ndarray, passage: int, diagonal: int) -> tuple[int, int]:
        """Least edits that turn the passage into a part of ``data`` inside the band, and where that part ends."""
        word, width = self.data[passage], 2 * BAND + 2 * int(self.edits[passage]) + 1
        first = diagonal - int(self.edits[passage])
        padded = np.zeros(len(word) + width, dtype=np.uint8)
        low, high = max(first, 0), min(first + len(padded), len(data))
        padded[low - first : high - first] = data[low:high]
        same = padded.tobytes().find(word.tobytes())
        if 0 <= same < width:
            return 0, first + len(word) + same
        steps = np.arange(width)
        cost = np.zeros(width, dtype=np.int64)  # the part may begin anywhere in the band
        skip = np.full(width, len(word) + 1, dtype=np.int64)
        for i, byte in enumerate(word):
            change = cost + (padded[i : i + width] != byte)
            skip[:-1] = cost[1:] + 1
            cost = np.minimum.accumulate(np.minimum(change, skip) - steps) + steps
        best = int(np.argmin(cost))
        return int(cost[best]), first + len(word) + best

    def matches(self, texts: list[bytes]) -> Iterator[Match]:
        """For each text and benchmark item that meet, the match with fewest edits."""
        if not self.data:
            return
        for t, text in enumerate(texts):
            data, origin = plain(text)
            best: dict[int, Match] = {}
            for passage, diagonal in zip(*map(np.ndarray.tolist, self.candidates(data))):
                item = self.items[passage]
                if item in best and not best[item].edits:
                    continue
                edits, end = self.align(data, passage, diagonal)
                if edits <= self.edits[passage] and (item not in best or edits < best[item].edits):
                    start = max(0, end - len(self.data[passage]))
                    end = min(end, len(origin))
                    best[item] = Match(t, item, int(origin[start]), int(origin[end - 1]) + 1, edits)
            yield from best.values()


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, Passages]]:
    """The benchmark's ids and passages, in blocks of bounded size."""
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BENCHMARK_BYTES + 1
    for block in range(blocks):
        items = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [r["id"] for r in items], Passages([r["text"].encode() for r in items])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``<id_col>, <item_col>, edits, start, end`` for every document and benchmark text that share a passage.

    ``start`` and ``end`` say about where the passage with fewest edits lies,
    in bytes of the document's UTF-8. Null and empty texts hold nothing, and
    benchmark texts under ``LEAST_BYTES`` are not looked for. Repeated rows on
    either side give repeated results. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for ids, passages in _blocks(benchmark, item_col, item_text_col):

        def scan(batches: Iterator[pa.RecordBatch], ids: list = ids, passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                hits = list(passages.matches(text_bytes(batch["text"])))
                own = batch["id"].take(pa.array([m.text for m in hits], pa.int64()))
                rest = [pa.array([ids[m.item] for m in hits], item_type)]
                rest += [pa.array(x, pa.int64()) for x in ([m.edits for m in hits], [m.start for m in hits], [m.end for m in hits])]
                yield pa.RecordBatch.from_arrays([own, *rest], ["id", "item", "edits", "start", "end"])

        kinds = rows.schema["id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
        item_type = pa.string() if kinds[1] == "string" else pa.int32() if kinds[1] == "int" else pa.int64()
        part = rows.mapInArrow(scan, f"id {kinds[0]}, item {kinds[1]}, edits bigint, start bigint, end bigint")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no passage with the benchmark."""
    for _, passages in _blocks(benchmark, item_col, item_text_col):

        def scan(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[m.text for m in passages.matches(text_bytes(batch[text_col]))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(scan, docs.schema)
    return docs
