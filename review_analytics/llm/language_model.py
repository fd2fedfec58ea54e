"""An interpolated modified Kneser-Ney bigram model of a corpus.

Words are known by 64-bit hashes. Spark counts them, then counts which word
follows which, in shards by the preceding word. A word so common that its
followers would outgrow a shard has them dealt over all shards. Each shard
becomes a file of sorted hash arrays in the shared folder; workers map the
files into memory and look up the bigrams of the texts that they score.

With c the counts, D the discounts of Chen and Goodman (1999), V the number
of distinct words and N1 the number of different words beside another:

    p(w | u) = (max(c(u w) - D(c), 0) + sum of D over u's followers * p(w)) / c(u)
    p(w)     = (max(N1(. w) - D', 0) + sum of D' over all words / (V + 1)) / N1(. .)

so that a word never seen has a share too. A text ends with an end mark, which
is counted and scored as a word, and begins with a start mark, which is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.arrays import map_arrays, save_arrays
from review_analytics.llm.text import Words, mix, slices, sums_by_text, text_bytes
from review_analytics.workdir import new_run_dir, stored

END, START = np.uint64(0x5E1D), np.uint64(0x57A7)
#: Words of the corpus for each shard of the model, about.
SHARD_WORDS = 4 << 20
#: Words that a task gathers before it counts them and hands them on.
HELD_WORDS = 2 << 20


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words with an end mark after each text, the hash before each, and the texts' bounds."""
    words = Words(texts, lower=True)
    tokens = np.insert(words.hashes(), words.first[1:], END)
    bounds = words.first + np.arange(len(words.first))
    before = np.concatenate(([START], tokens[:-1]))
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and the tokens before them, from many texts at once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in slices(batches, "text"):
        held.append(_tokens(text_bytes(batch["text"]))[:2])
        if sum(len(t) for t, _ in held) >= HELD_WORDS:
            yield np.concatenate([t for t, _ in held]), np.concatenate([b for _, b in held])
            held.clear()
    if held:
        yield np.concatenate([t for t, _ in held]), np.concatenate([b for _, b in held])


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order].astype(np.int64), first) if len(keys) else v for v in values)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) ^ mix(word))


def _blob(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a).tobytes()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


@dataclass(frozen=True)
class Model:
    """Where the model's arrays are, and its few global figures."""

    words: list[str]
    pairs: list[str]
    tokens: int
    vocabulary: int
    pair_types: int
    word_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]
    word_reserve: float
    #: For words dealt over all shards: kinds of followers seen once, twice, more often.
    spread: dict[int, tuple[int, int, int]]
    texts: int


def discounts(seen: list[int]) -> tuple[float, float, float]:
    """D1, D2 and D3+ from the numbers of things counted once to four times.

    A corpus too small for the estimate has a half where a figure is missing.
    """
    n1, n2, n3, n4 = seen
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    return tuple(
        min(max(k - (k + 1) * y * more / n, 0.1), k - 0.1) if n and more else k * 0.5
        for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    )


def _discounted(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *d])[np.minimum(counts, 3).astype(np.int64)], 0)


def _kinds(counts: np.ndarray, up_to: int) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, up_to + 1)]


def train(texts: DataFrame) -> Model:
    """Count a model over all rows of ``texts`` (one column, ``text``; null counts as empty)."""
    spark = texts.sparkSession

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _gathered(batches):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view("<i8")), pa.array(counts)], ["word", "n"])

    counted = texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(counted, "word-counts")
    end = int(END)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    tokens, vocabulary, n_texts = total
    shards = tokens // SHARD_WORDS + 1
    # At most as many words as there are shards can be this common, beside the start mark.
    common = {r["word"] for r in words.where(F.col("n") > tokens / shards / 2).select("word").collect()} if shards > 1 else set()
    common = np.array(sorted({int(START), *common}), dtype="<i8").view("<u8")
    folder = new_run_dir(spark, "language-model")

    def shard_of(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.where(np.isin(before, common), _pair(before, word), mix(before)) % np.uint64(shards)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, before in _gathered(batches):
            keys, first, counts = np.unique(_pair(before, word), return_index=True, return_counts=True)
            del keys
            before, word = before[first], word[first]
            shard = shard_of(before, word).astype(np.int64)
            order = np.lexsort((before, shard))
            before, word, counts, shard = before[order], word[order], counts[order].astype("<u4"), shard[order]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            for s in np.flatnonzero(np.diff(cuts)).tolist():
                own = slice(cuts[s], cuts[s + 1])
                heads, lengths = np.unique(before[own], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "shard": [s], "heads": [_blob(heads)], "lengths": [_blob(lengths.astype("<u4"))],
                    "word": [_blob(word[own])], "n": [_blob(counts[own])],
                })

    def merge_pairs(rows: pa.Table) -> pa.Table:
        before = np.repeat(_joined(rows["heads"], "<u8"), _joined(rows["lengths"], "<u4"))
        word = _joined(rows["word"], "<u8")
        pairs, first = np.unique(_pair(before, word), return_index=True)
        pairs, counts = _summed(_pair(before, word), _joined(rows["n"], "<u4"))
        before, word = before[first], word[first]
        heads, once, twice, more = _summed(before, counts == 1, counts == 2, counts > 2)
        wide = counts >= 255
        path = save_arrays(folder, {
            "pairs": pairs, "n": np.minimum(counts, 255).astype(np.uint8),
            "wide": pairs[wide], "wide_n": counts[wide],
            "heads": heads, "once": once.astype("<u4"), "twice": twice.astype("<u4"), "more": more.astype("<u4"),
        })
        spread = np.isin(heads, common)
        preceded, kinds = np.unique(word, return_counts=True)
        at = (mix(preceded) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        cuts = np.searchsorted(at[order], np.arange(shards + 1))
        return pa.table({
            "part": np.arange(shards), "shard": np.full(shards, rows["shard"][0].as_py()),
            "path": [path] + [None] * (shards - 1),
            "seen": [[len(pairs), *_kinds(counts, 4)]] + [None] * (shards - 1),
            "spread": [np.column_stack([heads.view("<i8"), once, twice, more])[spread].ravel().tolist()] + [None] * (shards - 1),
            "word": [_blob(preceded[order[a:b]]) for a, b in zip(cuts, cuts[1:])],
            "n": [_blob(kinds[order[a:b]].astype("<u4")) for a, b in zip(cuts, cuts[1:])],
        })

    merged = stored(
        texts.mapInArrow(count_pairs, "shard bigint, heads binary, lengths binary, word binary, n binary")
        .groupBy("shard")
        .applyInArrow(merge_pairs, "part bigint, shard bigint, path string, seen array<bigint>, spread array<bigint>, word binary, n binary"),
        "pair-shards",
    )
    of_pairs = merged.where("path IS NOT NULL").select("shard", "path", "seen", "spread").collect()

    def merge_words(key: tuple, own: pa.Table) -> pa.Table:
        followed, kinds = _summed(_joined(own["word"].filter(own["word"].is_valid()), "<u8"), _joined(own["n"].filter(own["n"].is_valid()), "<u4"))
        counted = own.filter(own["count"].is_valid())
        order = np.argsort(counted["id"].to_numpy().view("<u8"))
        path = save_arrays(folder, {
            "words": counted["id"].to_numpy().view("<u8")[order], "n": counted["count"].to_numpy()[order], "kinds": kinds,
        })
        return pa.table({"part": [key[0].as_py()], "path": [path], "seen": [[*_kinds(kinds, 4), int((kinds > 2).sum())]]})

    empty = F.lit(None)
    by_part = merged.select("part", "word", "n", empty.cast("bigint").alias("id"), empty.cast("bigint").alias("count"))
    listed = words.mapInArrow(_with_part(shards), "part bigint, id bigint, count bigint")
    listed = listed.select("part", empty.cast("binary").alias("word"), empty.cast("binary").alias("n"), "id", "count")
    of_words = by_part.unionByName(listed).groupBy("part").applyInArrow(merge_words, "part bigint, path string, seen array<bigint>").collect()

    def ordered(rows: list, key: str) -> list[str]:
        paths = {r[key]: r["path"] for r in rows}
        return [paths.get(i, "") for i in range(shards)]

    seen_pairs = np.array([r["seen"] for r in of_pairs]).reshape(-1, 5).sum(axis=0).tolist()
    seen_words = np.array([r["seen"] for r in of_words]).reshape(-1, 5).sum(axis=0).tolist()
    word_d = discounts(seen_words[:4])
    spread: dict[int, tuple[int, int, int]] = {}
    for r in of_pairs:
        for head, *kinds in np.array(r["spread"], dtype=np.int64).reshape(-1, 4).tolist():
            spread[head] = tuple(a + b for a, b in zip(spread.get(head, (0, 0, 0)), kinds))
    reserve = float(np.dot(word_d, [seen_words[0], seen_words[1], seen_words[4]]))
    return Model(
        ordered(of_words, "part"), ordered(of_pairs, "shard"), tokens, vocabulary, seen_pairs[0],
        word_d, discounts(seen_pairs[1:]), reserve, spread, n_texts,
    )


def _with_part(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = mix(batch["word"].to_numpy().view("<u8")) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), batch["word"], batch["n"]], ["part", "id", "count"])

    return deal


def _find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in the sorted ``among``, and whether they are there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _by_shard(files: list[str], shard: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(len(files) + 1))
    for path, a, b in zip(files, cuts, cuts[1:]):
        if path and b > a:
            yield map_arrays(path), order[a:b]


def token_scores(model: Model, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the tokens in the training texts, and the model's probability of each after the one before it."""
    shards = np.uint64(len(model.words))
    words, of_word = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    count, kinds = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for arrays, own in _by_shard(model.words, (mix(words) % shards).astype(np.int64)):
        at, known = _find(words[own], arrays["words"])
        count[own[known]] = arrays["n"][at[known]]
        kinds[own[known]] = arrays["kinds"][at[known]]
    alone = (_discounted(kinds, model.word_discounts) + model.word_reserve / (model.vocabulary + 1)) / max(model.pair_types, 1)
    if not model.pair_types:
        alone[:] = 1.0

    pairs, first, of_pair = np.unique(_pair(before, tokens), return_index=True, return_inverse=True)
    heads, word = before[first], of_word[: len(tokens)][first]
    common = np.array(sorted(model.spread), dtype="<i8").view("<u8")
    shard = np.where(np.isin(heads, common), pairs, mix(heads)) % shards
    seen, reserve = np.zeros(len(pairs), np.int64), np.zeros(len(pairs))
    for arrays, own in _by_shard(model.pairs, shard.astype(np.int64)):
        at, known = _find(pairs[own], arrays["pairs"])
        n = arrays["n"][at[known]].astype(np.int64)
        wide = np.flatnonzero(n == 255)
        if len(wide):
            n[wide] = arrays["wide_n"][_find(pairs[own[known]][wide], arrays["wide"])[0]]
        seen[own[known]] = n
        at, known = _find(heads[own], arrays["heads"])
        reserve[own[known]] = sum(d * arrays[k][at[known]] for d, k in zip(model.pair_discounts, ("once", "twice", "more")))
    for head, kinds_of in model.spread.items():
        reserve[heads.view("<i8") == head] = np.dot(model.pair_discounts, kinds_of)
    total = np.where(heads == START, model.texts, count[of_word[len(tokens) :][first]])
    known = reserve > 0
    chance = alone[word]
    chance[known] = (_discounted(seen[known], model.pair_discounts) + reserve[known] * chance[known]) / total[known]
    return count[of_word[: len(tokens)]], chance[of_pair]


def score(model: Model, docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """``<id_col>, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity`` of every text.

    ``score`` is the model's log10 probability of the text with its end mark,
    ``base_score`` that of single words with one added to each count. A null
    text is scored as an empty one, whose only token is the end mark.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, before, bounds = _tokens(text_bytes(batch["text"]))
            counts, chances = token_scores(model, tokens, before)
            base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
            by_text = [sums_by_text(x, bounds) for x in (np.ones(len(tokens), np.int64), counts > 0, base, np.log10(chances))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], *map(pa.array, by_text)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(scan, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def score_held_out(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, fold: int = 2) -> DataFrame:
    """Train on all documents but those of one fold, then score every document with ``score``.

    A document's fold is the CRC-32 of its id, written as text, modulo
    ``folds``. A null id belongs to no fold and is trained on.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
    model = train(docs.where(~held_out).select(F.col(text_col).alias("text")))
    return score(model, docs, id_col, text_col, held_out)
