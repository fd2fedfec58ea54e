"""The bigram model against a plain-Python one, and its probabilities against their sum."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from review_analytics.llm import language_model as lm

SCHEMA = "doc_id bigint, text string, score string"
TEXTS = ["a b a c", "A b  c\nd", None, "", "a b a b a b e", "x", "c d a b", "d d d d", "b a", "e e a", "a b c d e f g", "Ä é a b"] * 3


def plain_model(texts):
    """Chance of a word after another, from the definition of the model."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    lines = [["<s>", *(t or "").translate(lower).split(), "</s>"] for t in texts]
    pairs = Counter((u, w) for line in lines for u, w in zip(line, line[1:]))
    total, before, kinds = Counter(), Counter(w for _, w in pairs), defaultdict(list)
    for (u, w), n in pairs.items():
        total[u] += n
        kinds[u].append(n)

    def cut(values):
        return lm.discounts([sum(v == k for v in values) for k in (1, 2, 3, 4)])

    d2, d1 = cut(pairs.values()), cut(before.values())
    off = lambda d, n: d[min(n, 3) - 1] if n else 0
    rest = sum(off(d1, n) for n in before.values())

    def chance(u, w):
        alone = (before[w] - off(d1, before[w]) + rest / (len(before) + 1)) / len(pairs)
        if not total[u]:
            return alone
        return (pairs[u, w] - off(d2, pairs[u, w]) + sum(off(d2, n) for n in kinds[u]) * alone) / total[u]

    return chance, before


def is_held_out(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


@pytest.mark.parametrize("shard_words", [lm.SHARD_WORDS, 20])
def test_scores_equal_a_plain_model(spark, monkeypatch, shard_words):
    monkeypatch.setattr(lm, "SHARD_WORDS", shard_words)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "a b", "clash"), (3, "", "clash")]
    got = lm.score_held_out(spark.createDataFrame(rows, SCHEMA)).collect()
    chance, before = plain_model([t for i, t, _ in rows if not is_held_out(i)])
    assert math.isclose(sum(chance("a", w) for w in [*before, "never seen"]), 1)
    want = Counter()
    for i, t, _ in rows:
        line = ["<s>", *(t or "").replace("A", "a").split(), "</s>"]
        score = sum(math.log10(chance(u, w)) for u, w in zip(line, line[1:]))
        want[i, is_held_out(i), len(line) - 1, sum(w in before for w in line[1:]), round(score, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.score, 6)) for r in got) == want


def test_base_score_adds_one_to_each_count(spark):
    scored = {r.doc_id: r for r in lm.score_held_out(spark.createDataFrame([(0, "a a b", ""), (2, "b zz", "")], SCHEMA)).collect()}
    assert not scored[0].held_out and not scored[2].held_out
    # a and b twice, zz once, the end mark twice: 7 tokens, 4 words
    assert math.isclose(scored[2].base_score, math.log10(3 / 12) + math.log10(2 / 12) + math.log10(3 / 12))


def test_empty_table(spark):
    assert lm.score_held_out(spark.createDataFrame([], SCHEMA)).collect() == []


def test_discounts_stay_within_the_count():
    for seen in ([0, 0, 0, 0], [10, 5, 3, 2], [1, 100, 1, 100], [5, 0, 0, 9]):
        assert all(0 < d < k for k, d in zip((1, 2, 3), lm.discounts(seen)))
    assert np.allclose(lm.discounts([10, 5, 3, 2]), (0.5, 2 - 3 * 0.5 * 3 / 5, 3 - 4 * 0.5 * 2 / 3))
