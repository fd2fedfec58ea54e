"""MinHash groups, token alignment and phrases against plain-Python versions, on rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from review_analytics.llm import alignment, minhash, phrases

SCHEMA = "doc_id bigint, text string, lang string, id string, n bigint, node string, phrase string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "clash", 0, "clash", "clash") for i, t, lang in rows], SCHEMA)


def prose(r, n, words=400):
    return [f"w{r.randrange(words)}" for _ in range(n)]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def odd_texts(seed=3):
    r = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "ONE", "one one one", "é ß", "two words", "Two  WORDS", " ".join(prose(r, 5000))]
    for _ in range(12):  # copies with ever more changed words
        base = prose(r, r.choice([12, 60, 300]))
        for changes in range(0, 12):
            copy = list(base)
            for _ in range(changes * len(base) // 60):
                copy[r.randrange(len(copy))] = f"x{r.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts


def same_groups(rows, texts, percent=80):
    sets = []
    for t in texts:
        words = [w for w in lower(t).translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
        sets.append({tuple(words[i : i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))})
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)
    }


def test_similar_documents_equal_brute_force(spark):
    texts = odd_texts()
    same_groups(minhash.near_duplicates(table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect(), texts)


def test_full_buckets_are_cut_by_other_bands(spark, monkeypatch):
    monkeypatch.setattr(minhash, "FULL", 3)
    texts = odd_texts(5)
    same_groups(minhash.near_duplicates(table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect(), texts)


def test_similar_documents_with_repeated_and_null_ids(spark):
    long = " ".join(prose(random.Random(1), 80))
    rows = [(5, long, None), (5, long, None), (5, "other text", None), (None, long, None), (None, "alone here", None), (3, "other text", None)]
    got = Counter((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(table(spark, rows)).collect())
    assert got == {(5, 5, True): 2, (5, 3, False): 1, (None, 5, False): 1, (None, None, True): 1, (3, 3, True): 1}
    assert minhash.near_duplicates(table(spark, [])).count() == 0


def test_a_bucket_needs_few_links_to_connect_its_copies(spark):
    r = random.Random(8)
    base = prose(r, 200)
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(150)]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)])
    same_groups(minhash.near_duplicates(docs).collect(), texts)
    nodes = minhash.signatures(docs, "doc_id", "text").withColumnRenamed("id", "node")
    (bucket,) = minhash._with_sets(nodes.coalesce(1)).withColumn("key", minhash.F.lit(0).cast("bigint")).toArrow().combine_chunks().to_batches()
    a, b = minhash.bucket_links(bucket, 80, minhash.least_matches(0.8, 1e-4))
    assert len(a) == len(b) == len(texts) - 1 and len(set(b.tolist())) == len(b)


def test_full_sets_go_again_only_where_a_link_into_another_part_is_possible(spark):
    r = random.Random(9)
    base, other = prose(r, 200), prose(r, 200)
    texts = [" ".join([*t[:i], f"x{i}", *t[i + 1 :]]) for t in (base, other) for i in range(5)]
    nodes = minhash.signatures(table(spark, [(i, t, None) for i, t in enumerate(texts)]), "doc_id", "text").withColumnRenamed("id", "node")
    columns = {"key": minhash.F.lit(0).cast("bigint"), "part": minhash.F.when(minhash.F.col("node") < 4, 0).when(minhash.F.col("node") == 4, 4).otherwise(5)}
    (bucket,) = nodes.coalesce(1).withColumns(columns).toArrow().combine_chunks().to_batches()
    found = minhash.open_rows(bucket, 80, minhash.least_matches(0.8, 1e-4))
    assert sorted(bucket["node"].to_numpy()[found].tolist()) == [0, 1, 2, 3, 4]


def test_least_matches_rise_with_the_similarity():
    loose, strict = minhash.least_matches(0.5, 1e-6), minhash.least_matches(0.8, 1e-6)
    assert all(a < b for a, b in zip(loose, strict)) and strict[-1] < 0.9 * minhash.VALUES


def aligned_by_hand(texts):
    """Each text's groups and linked pairs, from both libraries over the whole text."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    letters = alignment._byte_level()
    out = []
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            out.append(([], [], [], []))
            continue
        a_ends = {sum(map(len, a_bytes[: i + 1])): i for i in range(len(a))}
        b_ends = {sum(map(len, b_bytes[: i + 1])): i for i in range(len(b))}
        common = sorted(a_ends.keys() & b_ends.keys())
        groups, i, j = [], 0, 0
        for end in common:
            groups.append((a[i : a_ends[end] + 1], b[j : b_ends[end] + 1]))
            i, j = a_ends[end] + 1, b_ends[end] + 1
        out.append((a, b, groups, [(a[a_ends[e]], b[b_ends[e]]) for e in common]))
    return out


TEXTS = [
    None, "", " ", "a", " lead and trail ", "tabs\tand\nlines\r\n\n  two  spaces", "<s> <|endoftext|> </s> <unk>", "é ß ﬁ 漢字 🙂 é",
    "it's don't we'll 'tis", "x y   z　w", "▁ odd ▁piece", "nul\0 byte \x1c here", "the cat sat on the mat, the cat sat", "word" * 3000,
    "the cat sat on the mat, the cat sat",
]


def test_alignment_equals_both_libraries_over_whole_texts(spark):
    texts = [*TEXTS, " ".join(prose(random.Random(2), 3000))]
    by_hand = aligned_by_hand(texts)
    counts = Counter(p for *_, links in by_hand for p in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = alignment.alignment_digest(table(spark, [(i, t, None) for i, t in enumerate(texts)]), *FILES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = by_hand[r.doc_id]
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.groups_sha256 == (hashlib.sha256(shown.encode()).hexdigest() if a else "")
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_new_words_are_encoded_together_and_aligned_as_alone():
    class Counted:
        def __init__(self, model):
            self.model, self.texts = model, 0

        def encode(self, text):
            self.texts += 1
            return self.model.encode(text)

    aligner = alignment.Aligner(*FILES)
    aligner.b = Counted(aligner.b)
    words = [*dict.fromkeys(prose(random.Random(4), 5000, 1000))]
    found = aligner.alignments(words)
    assert aligner.b.texts == 1
    odd = [*words[:200], "ﬁ", "it's", " lead", "a\nb", "end\n", "漢字🙂", *words[200:]]
    aligner.known = {}
    assert [aligner._align(w) for w in odd] == aligner.alignments(odd) and found == aligner.alignments(words)


def test_alignment_counts_add_up_over_shards_and_levels(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SHARD_PAIRS", 16)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    texts = [*TEXTS, *([TEXTS[12]] * 300)]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)]).repartition(12)
    counts = Counter(alignment.pair_code(*p) for *_, links in aligned_by_hand(texts) for p in links)
    groups = alignment.token_groups(docs.select("text", alignment.F.col("doc_id").alias("id")), FILES)
    files, highest = alignment.build_counts(alignment.partial_counts(groups))
    pairs = alignment.np.array([*counts, alignment.pair_code(7, 7)])
    assert alignment.pair_counts(files, pairs).tolist() == [*counts.values(), 0] and len(files) > 1
    assert highest.max() == max(counts.values())


def test_stored_alignments_take_three_bytes_a_token(spark):
    texts = [*TEXTS, " ".join(prose(random.Random(5), 2000))]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)])
    rows = alignment.token_groups(docs.select("text", alignment.F.col("doc_id").alias("id")), FILES).orderBy("id").collect()
    assert all(len(r.groups) == 3 * (r.n_a + r.n_b) for r in rows) and rows[-1].n_a > 2000
    shown = alignment.groups_text(*alignment._marks(alignment.pa.array([bytes(r.groups) for r in rows])))
    for (*_, groups, _), text in zip(aligned_by_hand(texts), shown.to_pylist()):
        assert text == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_documents(table(spark, []), *FILES).count() == 0
    assert alignment.align_documents(table(spark, [(1, None, None)]), *FILES).first().n_links == 0


def phrases_by_hand(docs, min_count, percent, top):
    n, f = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = lang or "und"
        for piece in lower(text).translate(str.maketrans(dict.fromkeys(".,;:!?\n\v\f\r", "\n"))).split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= percent * a for b in longer):
                continue
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    return out


def phrase_rows():
    r = random.Random(9)
    docs = [(None, "en"), ("", None), (" , ", "de"), ("ha " * 200, "en"), ("Née à Paris. née\tà\x0bParis", None)]
    for lang, words in (("en", 12), (None, 9), ("de", 30)):
        for _ in range(60):
            text = "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in prose(r, 40, words))
            docs.append((f"{text} In the Long Run", lang))
    return docs


@pytest.mark.parametrize("budget, shard", [(1 << 21, 1 << 20), (150, 8)])
def test_phrases_equal_brute_force(spark, monkeypatch, budget, shard):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", budget)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    docs = phrase_rows()
    got = phrases.collocations(table(spark, [(i, t, lang) for i, (t, lang) in enumerate(docs)]).repartition(5), min_count=8, top=50)
    rows = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got.collect()}
    assert rows == phrases_by_hand(docs, 8, 80, 50)


def test_words_whose_hashes_swap_are_counted_apart(spark):
    # "on" and "54" turn into each other when their bytes are flipped for the second hash.
    docs = [("on time on time 54 days", "en")] * 9
    got = phrases.collocations(table(spark, [(i, t, lang) for i, (t, lang) in enumerate(docs)]).coalesce(1), min_count=8)
    rows = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got.collect()}
    assert rows == phrases_by_hand(docs, 8, 80, 2000)
    counted = phrases.word_counts(table(spark, [(0, "on on 54", "en")])).collect()
    assert {(r.word, r.n) for r in counted} == {("on", 2), ("54", 1)}


def test_every_phrase_is_counted_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 50)
    texts = table(spark, [(i, f"the cat w{i % 40} x{i}. the cat", "en") for i in range(200)]).select("lang", "text").repartition(3)
    dictionary = phrases.build_dictionary(phrases.word_counts(texts).where("n >= 5"))
    found = phrases.phrase_counts(phrases.suffixes(texts, dictionary), dictionary, 5).collect()
    assert Counter((r.phrase, r.f) for r in found) == Counter([("the cat", 400), *((p, 5) for i in range(40) for p in (f"cat w{i}", f"the cat w{i}"))])


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(table(spark, [])).count() == 0
