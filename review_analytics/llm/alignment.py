"""Tokens of two vocabularies aligned by the bytes that they cover.

Where tokens of both end at the same byte, the two are linked. Each linked
pair of ids is counted over the corpus: the distinct pairs get a minimal
perfect hash, in shards, and tasks add their counts into dense vectors indexed
by it, which are then added up in a tree. A second pass over the stored
alignments maps the vectors into memory and looks up each document's pairs; the
stored ids verify every look-up.

Texts are aligned in units, cut before each single space. No token of either
vocabulary reaches across such a cut, so the alignment of a unit is found once
and remembered, and many units are encoded as one text.

Alignments are stored as marks: three bytes for each token, with its id and what
follows it. They are written out as text only for the result, a block at a time.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from review_analytics.llm.arrays import map_arrays, save_arrays
from review_analytics.llm.line_dedup import look_up, perfect_hash
from review_analytics.llm.text import mix, slices, sums_by_text
from review_analytics.workdir import new_run_dir, stored

#: Distinct pairs in one shard of the index, about; 16 bytes each.
SHARD_PAIRS = 1 << 20
#: Pairs that a task counts before it hands them on.
HELD_PAIRS = 1 << 18
#: Vectors that one task adds up.
FAN_IN = 16
#: Memory for the units that a worker remembers, about.
HELD_BYTES = 96 << 20
#: Units encoded as one text; the libraries' results take much more memory than the ids that are kept.
ENCODED_UNITS = 1 << 11
#: Bytes of text aligned at once, and of groups read at once.
BLOCK_BYTES = 1 << 19

_CUT = re.compile(r"(?<=\S) (?=\S)")

#: A unit's tokens: how many of each vocabulary, and the groups as marks; without groups if the tokens don't spell it.
Unit = tuple[int, int, bytes | None]
NOT_SPELLED: Unit = (0, 0, None)


#: What follows a token, in the last two bits of its mark: another of its kind, the group's B side, another group, or nothing.
TOKEN, SIDE, GROUP, END = range(4)
FOLLOWED_BY = pa.array([",", "|", ";", ""])


#: Bytes of a mark; ids have 22 bits.
MARK_BYTES = 3
#: How alignments are stored. A task holds a whole row group, and the JVM sets memory apart for each large page.
SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size": 128 << 10}


def pair_code(a: int, b: int) -> int:
    return a << 32 | b


def shard_of(pairs, shards: int):
    """The shard of each pair, for a column as for an array."""
    return pairs % 1_000_003 % shards


def _packed(marks: np.ndarray) -> bytes:
    return marks.astype("<u4").view("u1").reshape(-1, 4)[:, :MARK_BYTES].tobytes()


def _unpacked(marks: bytes) -> np.ndarray:
    whole = np.zeros((len(marks) // MARK_BYTES, 4), dtype="u1")
    whole[:, :MARK_BYTES] = np.frombuffer(marks, "u1").reshape(-1, MARK_BYTES)
    return whole.view("<u4").ravel().astype(np.int64)


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and a piece vocabulary that marks spaces (B)."""

    def __init__(self, a_file: str, b_file: str):
        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        letters = _byte_level()
        self.a_bytes = {
            i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            for token, i in self.a.get_vocab().items()
        }
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"pieces of {b_file} reach across words, so texts can't be aligned word by word")
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        # The same as columns, from which many ids are looked up at once.
        self.a_column = pa.array([self.a_bytes.get(i, b"") for i in range(max(self.a_bytes) + 1)], pa.binary())
        self.b_column = pa.array(self.b_bytes, pa.binary())
        if max(len(self.a_column), len(self.b_column)) > 1 << 8 * MARK_BYTES - 2:
            raise ValueError(f"{a_file} or {b_file} has ids of more than {8 * MARK_BYTES - 2} bits")
        self.known: dict[str, Unit] = {}
        self.held = 0

    def _align(self, unit: str) -> Unit:
        """One unit's alignment."""
        whole = f" {unit}".encode()
        a, b = self.a.encode(f" {unit}", add_special_tokens=False).ids, self.b.encode(unit)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return NOT_SPELLED
        b_ends = {end: j for j, end in enumerate(accumulate(map(len, b_parts)), 1)}
        marks, a_from, b_from = [], 0, 0
        for i, end in enumerate(accumulate(map(len, a_parts)), 1):
            if j := b_ends.get(end):
                for ids, after in ((a[a_from:i], SIDE), (b[b_from:j], GROUP)):
                    marks += [x << 2 | TOKEN for x in ids[:-1]] + [ids[-1] << 2 | after]
                a_from, b_from = i, j
        return len(a), len(b), _packed(np.array(marks, dtype=np.int64))

    def _align_all(self, units: list[str]) -> list[Unit]:
        """``_align`` for units without white space at either end, encoded as one text.

        If its tokens don't spell that text, halves of the units are tried, and a few left are encoded alone.
        """
        if len(units) < 16:
            return list(map(self._align, units))
        text = " ".join(units)
        whole = f" {text}".encode()
        ends = np.cumsum(np.fromiter((len(u.encode()) + 1 for u in units), np.int64, len(units)))
        sides, shared = [], np.ones(len(whole) + 1, dtype=bool)
        (a,) = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)
        for ids, column in ((a.ids, self.a_column), (self.b.encode(text), self.b_column)):
            tokens = column.take(pa.array(ids, pa.int64()))
            reached = np.cumsum(pc.binary_length(tokens).to_numpy(), dtype=np.int64)
            if not len(reached) or reached[-1] != len(whole) or tokens.buffers()[2].to_pybytes()[: len(whole)] != whole:
                middle = len(units) // 2
                return self._align_all(units[:middle]) + self._align_all(units[middle:])
            there = np.zeros(len(whole) + 1, dtype=bool)
            there[reached] = True
            shared &= there
            sides.append((np.array(ids), np.diff(np.searchsorted(reached, ends, side="right"), prepend=0), reached))
        (a_ids, a_counts, a_ends), (b_ids, b_counts, b_ends) = sides
        group = np.cumsum(shared) - shared  # of the token that ends at a byte
        after = np.concatenate([np.where(shared[a_ends], SIDE, TOKEN), np.where(shared[b_ends], GROUP, TOKEN)])
        order = np.argsort(np.concatenate([2 * group[a_ends], 2 * group[b_ends] + 1]), kind="stable")
        marks = _packed((np.concatenate([a_ids, b_ids]) << 2 | after)[order])
        bounds = [0, *(MARK_BYTES * np.cumsum(a_counts + b_counts)).tolist()]
        return list(zip(a_counts.tolist(), b_counts.tolist(), (marks[i:j] for i, j in zip(bounds, bounds[1:]))))

    def alignments(self, units: list[str]) -> list[Unit]:
        """The alignment of each unit; they are distinct.

        Units are remembered until ``HELD_BYTES`` are full. Frequent ones come
        early, so those stay; when most units of a batch are new, the worker
        starts afresh.
        """
        found = list(map(self.known.get, units))
        new = [i for i, unit in enumerate(found) if unit is None]
        if self.held > HELD_BYTES and 2 * len(new) > len(units):
            self.known, self.held = {}, 0
        # White space at a unit's end would meet the space between two units.
        bare = [i for i in new if units[i] and not units[i][0].isspace() and not units[i][-1].isspace()]
        for i in set(new).difference(bare):
            found[i] = self._align(units[i])
        for start in range(0, len(bare), ENCODED_UNITS):
            part = bare[start : start + ENCODED_UNITS]
            for i, unit in zip(part, self._align_all([units[i] for i in part])):
                found[i] = unit
        if self.held <= HELD_BYTES:
            self.known.update((units[i], found[i]) for i in new)
            self.held += sum(250 + 10 * len(units[i]) for i in new)
        return found


@lru_cache(maxsize=4)
def _aligner(a_file: str, b_file: str) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(a_file, b_file)


def token_groups(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """``id, n_a, n_b, groups`` of every text, the groups as marks; zeros and no groups for those that the tokens don't spell."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            texts = [_CUT.split(t) if t else [] for t in batch["text"].to_pylist()]
            bounds = np.cumsum([0, *map(len, texts)])
            units = pa.array(chain.from_iterable(texts), pa.string()).dictionary_encode()
            n_a, n_b, groups = zip(*_aligner(*files).alignments(units.dictionary.to_pylist()) or [NOT_SPELLED])
            # A text with a unit that isn't spelled gets a null here.
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(groups, pa.binary()).take(units.indices)), b"")
            spelled, each = joined.is_valid().to_numpy(zero_copy_only=False), units.indices.to_numpy()
            counts = [pa.array(sums_by_text(np.array(n)[each], bounds) * spelled) for n in (n_a, n_b)]
            columns = [*counts, joined.fill_null(b"")]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_a", "n_b", "groups"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"id {kind}, n_a bigint, n_b bigint, groups binary")


def _marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The marks of all texts, and where each text's begin (and the last's end)."""
    bounds = np.cumsum([0, *pc.binary_length(column).to_pylist()]) // MARK_BYTES
    return _unpacked(b"".join(column.to_pylist())), bounds


def _linked(marks: np.ndarray) -> np.ndarray:
    """The pair of each group's last tokens."""
    a, b = (marks[marks & 3 == after] >> 2 for after in (SIDE, GROUP))
    return pair_code(a, b)


@lru_cache(maxsize=1)
def _written(bits: int) -> pa.Array:
    """Every mark of so many bits as text."""
    marks = np.arange(1 << bits)
    return pc.binary_join_element_wise(pa.array(marks >> 2).cast(pa.string()), FOLLOWED_BY.take(pa.array(marks & 3)), "")


def groups_text(marks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each text's groups written out, as in ``1,2|7;3|8,9``."""
    marks = marks.copy()
    marks[bounds[1:][np.diff(bounds) > 0] - 1] |= END
    written = _written(max(2, int(marks.max(initial=0)).bit_length())).take(pa.array(marks))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), written), "")


def _codes(pairs: np.ndarray) -> np.ndarray:
    """An array of two unsigned 64-bit hashes for each pair code."""
    first = mix(pairs.astype(np.uint64))
    return np.column_stack([first, mix(first + np.uint64(1))])


def partial_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how often tasks found each pair linked; a pair has several rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _aligner.cache_clear()  # the worker may have aligned before, and needs the memory now
        held: Counter[int] = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["pair", "n"])

        for batch in slices(batches, "groups", BLOCK_BYTES):
            pairs, times = np.unique(_linked(_marks(batch["groups"])[0]), return_counts=True)
            for pair, n in zip(pairs.tolist(), times.tolist()):
                held[pair] += n
            if len(held) >= HELD_PAIRS:
                yield rows()
        if held:
            yield rows()

    return aligned.select("groups").mapInArrow(scan, "pair bigint, n bigint")


def build_counts(partial: DataFrame) -> tuple[list[str], np.ndarray]:
    """Files of the count vectors by shard, and the highest count of each B id.

    ``shard_of`` says where a pair belongs. The second result has one number
    for each id up to the largest linked one.
    """
    partial = stored(partial, "linked-pairs")
    distinct = stored(partial.select("pair").distinct(), "distinct-pairs")
    shards = distinct.count() // SHARD_PAIRS + 1
    folder = new_run_dir(partial.sparkSession, "pair-counts")
    shard = shard_of(F.col("pair"), shards).alias("shard")

    def number(rows: pa.Table) -> pa.Table:
        pairs = rows["pair"].to_numpy()
        index, numbers = perfect_hash(_codes(pairs))
        keys = np.empty(len(pairs), dtype=np.int64)
        keys[numbers] = pairs
        return pa.table({"shard": rows["shard"].slice(0, 1), "path": [save_arrays(folder, index | {"keys": keys})]})

    built = distinct.select(shard, "pair").groupBy("shard").applyInArrow(number, "shard bigint, path string").collect()
    paths = {r["shard"]: r["path"] for r in built}

    def add_rows(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = map_arrays(paths[key[0].as_py()])
        counts = np.zeros(len(index["keys"]), dtype=np.int64)
        for batch in batches:
            np.add.at(counts, look_up(index, _codes(batch["pair"].to_numpy())), batch["n"].to_numpy())
        yield vector(key, counts)

    def add_vectors(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield vector(key, sum(np.frombuffer(v, "<i8") for batch in batches for v in batch["counts"].to_pylist()))

    def vector(key: tuple[pa.Scalar, ...], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"shard": [key[0].as_py()], "part": [key[1].as_py()], "counts": [counts.tobytes()]})

    # A vector is added up from as many rows as it has numbers, or more, so all of them together are no larger than the rows.
    kind = "shard bigint, part bigint, counts binary"
    parts = max(1, partial.count() // (shards * SHARD_PAIRS))
    vectors = partial.select(shard, F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"), "pair", "n")
    vectors = vectors.groupBy("shard", "part").applyInArrow(add_rows, kind)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.withColumn("part", F.col("part") % parts).groupBy("shard", "part").applyInArrow(add_vectors, kind)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, counts in zip(batch["shard"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(counts, "<i8")
                ids = map_arrays(paths[shard])["keys"] & 0xFFFFFFFF
                highest = np.zeros(int(ids.max()) + 1, dtype=np.int64)
                np.maximum.at(highest, ids, counts)
                path = save_arrays(folder, {"counts": counts})
                b = np.flatnonzero(highest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(b), pa.int64()), pa.array([path] * len(b)), pa.array(b), pa.array(highest[b])],
                    ["shard", "path", "b", "highest"],
                )

    done = stored(vectors.mapInArrow(finish, "shard bigint, path string, b bigint, highest bigint"), "highest-counts")
    files = [""] * shards
    for r in done.select("shard", "path").distinct().collect():
        files[r["shard"]] = f"{paths[r['shard']]} {r['path']}"
    # One row for each id of the vocabulary at most.
    best = done.groupBy("b").agg(F.max("highest").alias("highest")).toPandas()
    highest = np.zeros(int(best["b"].max()) + 1 if len(best) else 0, dtype=np.int64)
    highest[best["b"]] = best["highest"]
    return files, highest


def pair_counts(files: list[str], pairs: np.ndarray) -> np.ndarray:
    """How often each pair is linked in the corpus; 0 for pairs that it doesn't have."""
    found = np.zeros(len(pairs), dtype=np.int64)
    shard = shard_of(pairs, len(files))
    for i in np.unique(shard).tolist():
        if files[i]:
            index, counts = map(map_arrays, files[i].split(" "))
            own = np.flatnonzero(shard == i)
            numbers = look_up(index, _codes(pairs[own]))
            same = (numbers >= 0) & (index["keys"][numbers] == pairs[own])
            found[own[same]] = counts["counts"][numbers[same]]
    return found


def align_documents(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every document.

    ``a_file`` is a byte-level vocabulary for the library ``tokenizers``, which
    gets the text after a space; ``b_file`` a byte-pair model of sentencepiece,
    which adds that space. Special tokens are neither added nor recognised.
    Where tokens of both end at the same byte, a group of tokens ends and its
    last two are linked. ``groups`` lists the ids, as in ``1,2|7;3|8,9``.
    ``n_best`` counts the links whose pair is linked most often in the corpus
    among all pairs of its B id, ties included; ``count_sum`` adds up how
    often each link's pair is linked.

    A text that is null, empty, or not spelled exactly by its tokens has zeros
    and an empty ``groups``. Repeated rows count each time. Other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = stored(token_groups(texts, (a_file, b_file)), "aligned-tokens", SMALL_GROUPS)
    vectors, highest = build_counts(partial_counts(aligned))
    names = ["n_groups", "n_links", "n_best", "count_sum"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "groups", BLOCK_BYTES):
            marks, bounds = _marks(batch["groups"])
            pairs, each = np.unique(_linked(marks), return_inverse=True)
            counts = pair_counts(vectors, pairs)
            best = counts == highest[pairs & 0xFFFFFFFF]
            links = sums_by_text(marks & 3 == GROUP, bounds)
            n, ends = pa.array(links), np.cumsum([0, *links])
            sums = [pa.array(sums_by_text(x[each], ends)) for x in (best, counts)]
            columns = [batch["id"], batch["n_a"], batch["n_b"], n, n, *sums, groups_text(marks, bounds)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_a", "n_b", *names, "groups"])

    kind = texts.schema["id"].dataType.simpleString()
    return aligned.mapInArrow(scan, f"`{id_col}` {kind}, n_a bigint, n_b bigint, {', '.join(f'{n} bigint' for n in names)}, groups string")


def alignment_digest(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``align_documents`` with ``groups_sha256`` in place of the groups; it is empty for documents without tokens."""
    aligned = align_documents(docs, a_file, b_file, id_col, text_col)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
