"""Frequent phrases whose words stick together, from depth-truncated suffix trees.

Every word starts a suffix of its sentence, cut to the longest phrase length.
The tree of all suffixes is too large for one machine, so it is partitioned
by first words (Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings", 2011): first words are packed into groups
of about equal frequency, and a first word that exceeds the budget gets
several groups, told apart by the next two words; its pairs then get leaves of
their own, so that each is counted in one group. Tasks build each group's
subtree on their own; a phrase's frequency is the total of the leaves below
its node.

Words below the threshold can't be in a frequent phrase, so they end a suffix.
The others get numbers from a minimal perfect hash that workers map into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.arrays import map_arrays, save_arrays
from review_analytics.llm.line_dedup import look_up, perfect_hash
from review_analytics.llm.text import LOWER, mix, slices, span_hashes, text_bytes
from review_analytics.operators.joins import skew_join
from review_analytics.operators.topk import top_k_per_group
from review_analytics.workdir import new_run_dir, stored

#: Words in the longest phrase.
DEPTH = 4
#: Suffixes whose subtree one task builds, about.
GROUP_SUFFIXES = 1 << 20
#: Frequent words in one shard of the dictionary, about.
SHARD_WORDS = 1 << 20
#: Bytes of text that a task counts words or suffixes in at once, unless a single text is longer.
WORD_BYTES, SUFFIX_BYTES = 8 << 20, 4 << 20

_BLANK = np.isin(np.arange(256), [9, 32])
_BREAK = np.isin(np.arange(256), [*range(10, 14), *b".,;:!?"])
_OTHER = np.arange(256, dtype=np.uint8) ^ np.uint8(0x5A)


class Tokens:
    """The words of a batch's texts: where they lie, which text has them, and how many breaks come before."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.data = LOWER[raw]
        breaks = _BREAK[raw]
        gap = np.concatenate(([True], breaks | _BLANK[raw], [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        bounds = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(bounds, self.starts, side="right")
        self.piece = np.cumsum(breaks)[self.starts]

    def codes(self, language: np.ndarray) -> np.ndarray:
        """An array of two 64-bit hashes of each word and its text's language."""
        salt = language[self.text]
        first = span_hashes(self.data, self.starts, self.ends)
        return np.column_stack([mix(first ^ salt), span_hashes(_OTHER[self.data], self.starts, self.ends) ^ salt])


def _languages(column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For each row the place of its language among the distinct ones, these, and a hash for each row."""
    kinds = column.dictionary_encode()
    names = kinds.dictionary.to_pylist()
    place = kinds.indices.to_numpy(zero_copy_only=False)
    return place, names, _name_hashes(names)[place] if names else np.zeros(0, "<u8")


def _name_hashes(names: list[str]) -> np.ndarray:
    ends = np.cumsum([len(n.encode()) for n in names])
    return span_hashes(np.frombuffer("".join(names).encode(), np.uint8), np.concatenate(([0], ends[:-1])), ends)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each language has each word; ``texts`` has ``lang, text``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", WORD_BYTES):
            tokens = Tokens(text_bytes(batch["text"]))
            place, names, hashes = _languages(batch["lang"])
            codes = tokens.codes(hashes)
            # The columns are mixed differently: two words can have the same two hashes in reverse.
            _, first, n = np.unique(mix(codes[:, 0]) ^ mix(codes[:, 1]), return_index=True, return_counts=True)
            data = tokens.data.tobytes()
            words = [data[s:e].decode() for s, e in zip(tokens.starts[first].tolist(), tokens.ends[first].tolist())]
            lang = pa.array(names, pa.string()).take(pa.array(place[tokens.text[first]]))
            yield pa.RecordBatch.from_arrays([lang, pa.array(words, pa.string()), pa.array(n)], ["lang", "word", "n"])

    counted = texts.select("lang", "text").mapInArrow(scan, "lang string, word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def build_dictionary(frequent: DataFrame) -> list[str]:
    """Files of the dictionary of ``lang, word, n``, by shard.

    Shard ``i`` of ``s`` numbers its words ``i, i + s, i + 2 * s, ...``. It
    also says how many groups come before each word's first and how many the
    word has; groups of different shards are different.
    """
    shards = frequent.count() // SHARD_WORDS + 1
    folder = new_run_dir(frequent.sparkSession, "phrase-dictionary")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _word_codes(batch["lang"], batch["word"])
            shard = pa.array((codes[:, 0] % np.uint64(shards)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        lang, word = (rows[c].combine_chunks() for c in ("lang", "word"))
        codes = _word_codes(lang, word)
        index, numbers = perfect_hash(codes)
        order = np.argsort(numbers)
        n = rows["n"].to_numpy()[order]
        parts = -(-n // GROUP_SUFFIXES)
        light = np.where(parts == 1, n, 0)
        group = (np.cumsum(light) - light) // GROUP_SUFFIXES
        first = group.max() + 1 + np.cumsum(np.where(parts > 1, parts, 0)) - parts
        words = text_bytes(word.take(pa.array(order)))
        path = save_arrays(
            folder,
            index
            | {
                "prints": codes[order, 1],
                "group": np.where(parts > 1, first, group),
                "parts": parts,
                "letters": np.frombuffer(b"".join(words), np.uint8),
                "ends": np.cumsum([0, *map(len, words)]),
            },
        )
        return pa.table({"shard": rows["shard"].slice(0, 1), "path": [path]})

    built = frequent.mapInArrow(coded, "shard bigint, lang string, word string, n bigint").groupBy("shard")
    paths = {r["shard"]: r["path"] for r in built.applyInArrow(build, "shard bigint, path string").collect()}
    return [paths.get(i, "") for i in range(shards)]


def _word_codes(lang: pa.Array, word: pa.Array) -> np.ndarray:
    words = text_bytes(word)
    ends = np.cumsum([len(w) for w in words])
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.concatenate(([0], ends[:-1])) if len(words) else ends
    salt = _languages(lang)[2]
    return np.column_stack([mix(span_hashes(data, starts, ends) ^ salt), span_hashes(_OTHER[data], starts, ends) ^ salt])


def _find(dictionary: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, first group and number of groups; number -1 for words that aren't in the dictionary."""
    number, group, parts = (np.full(len(codes), fill, dtype=np.int64) for fill in (-1, 0, 1))
    shards = len(dictionary)
    shard = (codes[:, 0] % np.uint64(shards)).astype(np.int64)
    for i in range(shards):
        own = np.flatnonzero(shard == i)
        if dictionary[i] and len(own):
            arrays = map_arrays(dictionary[i])
            at = look_up(arrays, codes[own])
            same = (at >= 0) & (arrays["prints"][at] == codes[own, 1])
            own, at = own[same], at[same]
            number[own] = at * shards + i
            group[own] = arrays["group"][at] * shards + i
            parts[own] = arrays["parts"][at]
    return number, group, parts


def _spell(dictionary: list[str], numbers: np.ndarray) -> list[str]:
    """The words with these numbers."""
    out = []
    for number in numbers.tolist():
        arrays = map_arrays(dictionary[number % len(dictionary)])
        at = number // len(dictionary)
        out.append(arrays["letters"][arrays["ends"][at] : arrays["ends"][at + 1]].tobytes().decode())
    return out


def _runs(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of the columns, sorted, with their totals."""
    if not len(n):
        return columns, n
    order = np.lexsort(columns[::-1])
    columns, n = [c[order] for c in columns], n[order]
    new = np.concatenate(([True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))).nonzero()[0]
    return [c[new] for c in columns], np.add.reduceat(n, new)


def suffixes(texts: DataFrame, dictionary: list[str]) -> DataFrame:
    """``lang, group, leaves, totals``: the distinct suffixes of two words or more in each block of text, by group.

    A leaf are two 64-bit numbers, each with two words' numbers plus one, and
    zero behind the suffix's end; ``totals`` says how often the block has it.
    Where a first word has several groups, the leaf of a pair counts the longer
    suffixes that start with it, too.
    """
    if len(dictionary) * SHARD_WORDS > 1 << 31:
        raise ValueError("more frequent words than 32-bit numbers can tell apart; raise min_count")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SUFFIX_BYTES):
            tokens = Tokens(text_bytes(batch["text"]))
            place, names, hashes = _languages(batch["lang"])
            number, group, parts = _find(dictionary, tokens.codes(hashes))
            words = [number + 1]
            for k in range(1, DEPTH):
                follows = np.zeros(len(number), dtype=np.int64)
                goes_on = (words[-1][:-k] > 0) & (tokens.piece[k:] == tokens.piece[:-k])
                follows[:-k] = np.where(goes_on, number[k:] + 1, 0)
                words.append(follows)
            used = (words[1] > 0).nonzero()[0]
            head, rest = ((words[i][used] << 32 | words[i + 1][used]).astype(np.uint64) for i in (0, 2))
            pairs = ((parts[used] > 1) & (rest > 0)).nonzero()[0]
            used, head = np.concatenate([used, used[pairs]]), np.concatenate([head, head[pairs]])
            rest = np.concatenate([rest, np.zeros(len(pairs), np.uint64)])
            spread = mix(head ^ mix(rest >> np.uint64(32))) % parts[used].astype(np.uint64)
            group = group[used] + spread.astype(np.int64) * len(dictionary)
            (group, lang, head, rest), totals = _runs([group, place[tokens.text[used]], head, rest], np.ones(len(used), dtype=np.int64))
            starts = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(lang, prepend=-1))
            ends = [*starts[1:].tolist(), len(group)]
            leaves = [head[i:j].tobytes() + rest[i:j].tobytes() for i, j in zip(starts.tolist(), ends)]
            counts = totals.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[i] for i in lang[starts].tolist()], pa.string()),
                    pa.array(group[starts], pa.int64()),
                    pa.array(leaves, pa.binary()),
                    pa.array([counts[i:j].tobytes() for i, j in zip(starts.tolist(), ends)], pa.binary()),
                ],
                ["lang", "group", "leaves", "totals"],
            )

    return texts.select("lang", "text").mapInArrow(scan, "lang string, group bigint, leaves binary, totals binary")


def phrase_counts(leaves: DataFrame, dictionary: list[str], min_count: int) -> DataFrame:
    """``lang, phrase, size, f``: phrases of two to ``DEPTH`` words and how often they occur, ``min_count`` or more."""

    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, totals, lang = [np.zeros(0, "<u8")] * 2, np.zeros(0, np.int64), None
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def merge() -> None:
            nonlocal tree, totals
            blocks = [b.reshape(2, -1) for b, _ in waiting]
            tree, totals = _runs(
                [np.concatenate([tree[i], *(b[i] for b in blocks)]) for i in (0, 1)], np.concatenate([totals, *(n for _, n in waiting)])
            )
            waiting.clear()

        for batch in batches:
            for lang, block, n in zip(*(batch[c].to_pylist() for c in ("lang", "leaves", "totals"))):
                waiting.append((np.frombuffer(block, "<u8"), np.frombuffer(n, "<u4")))
                if sum(len(n) for _, n in waiting) > max(len(totals), GROUP_SUFFIXES // 2):
                    merge()
        merge()
        for depth in range(2, DEPTH + 1):
            # A node's total are the leaves below it.
            if depth == 2:
                whole = (tree[1] == 0) | ~_has_several_groups(dictionary, tree[0])
                (head,), f = _runs([tree[0][whole]], totals[whole])
                rest = np.zeros(len(head), "<u8")
            else:
                below = tree[1] if depth == 4 else tree[1] >> np.uint64(32) << np.uint64(32)
                reach = (tree[1] >> np.uint64(32) if depth == 3 else tree[1] & np.uint64(0xFFFFFFFF)) > 0
                (head, rest), f = _runs([tree[0][reach], below[reach]], totals[reach])
            kept = f >= min_count
            halves = [x for column in (head[kept], rest[kept]) for x in (column >> np.uint64(32), column & np.uint64(0xFFFFFFFF))]
            numbers = np.column_stack(halves[:depth]).astype(np.int64) - 1
            distinct, back = np.unique(numbers, return_inverse=True)
            words = np.array(_spell(dictionary, distinct), dtype=object)[back.reshape(numbers.shape)]
            n = len(numbers)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array(map(" ".join, words.tolist()), pa.string()),
                    pa.array([depth] * n, pa.int32()),
                    pa.array(f[kept], pa.int64()),
                ],
                ["lang", "phrase", "size", "f"],
            )

    return leaves.groupBy("lang", "group").applyInArrow(subtree, "lang string, phrase string, size int, f bigint")


def _has_several_groups(dictionary: list[str], heads: np.ndarray) -> np.ndarray:
    """Whether the first word of each leaf has several groups."""
    distinct, back = np.unique((heads >> np.uint64(32)).astype(np.int64) - 1, return_inverse=True)
    several = [map_arrays(dictionary[i % len(dictionary)])["parts"][i // len(dictionary)] > 1 for i in distinct.tolist()]
    return np.array(several, dtype=bool)[back]


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Every candidate with ``l, r, score`` of the cut in two that scores lowest."""
    cut = candidates.select("lang", "phrase", "f", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "f", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    both = skew_join(skew_join(cut, heads, ["lang", "head"]), tails, ["lang", "tail"])
    score = F.expr("(cast(f as decimal(20, 0)) * 2000000) div (l + r)")
    best = both.groupBy("lang", "phrase").agg(F.max("f").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(candidates: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of candidates inside a longer one that has ``percent`` or more of their occurrences."""
    inner = [
        F.struct(F.lit(size).alias("size"), F.lit(start).alias("start"), F.lit(length).alias("length"))
        for size in range(3, DEPTH + 1)
        for length in range(2, size)
        for start in range(1, size - length + 2)
    ]
    spans = candidates.select("lang", F.split("phrase", " ").alias("words"), "f", F.col("size").alias("whole"), F.inline(F.array(*inner)))
    parts = spans.where("size = whole").select("lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase"), "f")
    longer = parts.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    return skew_join(candidates, longer, ["lang", "phrase"]).where(F.lit(100) * F.col("longer") >= percent * F.col("f")).select("lang", "phrase")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases whose words stick together most.

    Texts are cut at the characters ``.,;:!?`` and line breaks, and these parts
    into words at spaces and tabs, with A-Z in lower case. A phrase has two to
    four words and occurs ``a`` times, ``min_count`` at least. Cut in two, its
    parts occur ``l`` and ``r`` times; of all cuts, the one with the lowest
    score ``2000000 * a / (l + r)``, rounded down, counts, and the earliest of
    equals. A phrase goes if a longer one that contains it has
    ``covered_percent`` or more of its occurrences. ``n`` is the number of
    words in the language. Ties in score go to the more frequent phrase, then
    to the first in byte order.

    A null language counts as ``und``; null, empty and blank texts have no
    words. Repeated rows count each time. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(word_counts(texts), "word-counts")
    frequent = words.where(F.col("n") >= min_count)
    dictionary = build_dictionary(frequent)
    candidates = stored(phrase_counts(suffixes(texts, dictionary), dictionary, min_count), "frequent-phrases")
    counts = candidates.select("lang", "phrase", "f").union(frequent.select("lang", "word", "n"))
    kept = _scored(candidates, counts).join(_covered(candidates, covered_percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(kept, ["lang"], order, top, spread_by=["phrase"])
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
