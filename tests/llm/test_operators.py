"""Each corpus operator against a brute-force version, on rows with nulls, repeats and clashing columns."""

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest

from review_analytics.llm import (
    chat,
    decontaminate,
    licenses,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, fp string, word string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, src, 0, "clash", "clash", "clash") for i, t, lang, src in rows], SCHEMA)


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioubdfgklmnprst") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n ", "one", "One\nTWO  words", "é" * 50 + " ß", prose(1), prose(1), prose(1) + " end", prose(2, 9000)]
    texts += [f"Shared line\n{prose(i)}\n  shared LINE " for i in range(10, 22)]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web") for i, t in enumerate(texts)]
    return table(spark, [*rows, rows[6], (None, prose(1), None, None)])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    texts = {(r.doc_id, simhash.fingerprint((r.text or "").encode()) % 2**64) for r in docs.collect()}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in rows} == texts and len(rows) == docs.count()
    for r in rows:
        near, grown = {int(r.fingerprint, 16)}, 0
        while len(near) != grown:
            grown = len(near)
            near |= {f for _, f in texts if any((f ^ g).bit_count() <= 3 for g in near)}
        assert r.component_id == min(i for i, f in texts if f in near and i is not None)
    assert simhash.near_duplicates(empty).collect() == []


@pytest.mark.parametrize("max_bits", range(1, 8))
def test_close_fingerprints_share_a_key(max_bits):
    r = random.Random(max_bits)
    for _ in range(2000):
        changed = {b // simhash.SEGMENT_BITS for b in r.sample(range(64), max_bits)}
        assert any(not changed & set(equal) for _, equal in simhash.chain_keys(max_bits))


def test_a_dense_group_of_fingerprints_is_linked_whole(spark):
    # A chain of single-bit steps, a cloud around one value, and far points.
    r = random.Random(5)
    values, step = {0}, 0
    for b in range(40):
        step |= 1 << b
        values.add(step)
    values |= {0xFFFF0000FFFF0000 ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(0, 64, 3)} | {r.getrandbits(64) for _ in range(200)}
    values = np.array(sorted(values), dtype=np.uint64)
    part = np.arange(len(values))
    for _ in range(60):
        for i, v in enumerate(values):
            near = np.bitwise_count(values ^ v) <= 3
            part[near] = part[near].min()
    got = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")).collect()
    parts = {np.int64(x.fp).view(np.uint64): x.part for x in got}
    assert len({(p, parts[v]) for p, v in zip(part, values)}) == len(set(part)) == len(set(parts.values()))


def test_dropping_near_duplicates_keeps_one_of_each_group(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] and ids[6] == 2 and ids[None] == 1 and not ids[7] and not ids[1]


def test_shared_lines_go_everywhere(docs, empty):
    rows = docs.collect()
    keys = Counter(k for r in rows for k in {x.strip().lower() for x in (r.text or "").split("\n")} if k)
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if keys[x.strip().lower()] < 10]
        want[r.doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, line_dedup.line_dedup_digest(docs).collect())) == want
    assert line_dedup.drop_shared_lines(empty).collect() == []
    assert {r.text for r in line_dedup.drop_shared_lines(docs).collect() if r.doc_id == 0} == {None}


def test_perfect_hash_numbers_every_key_once():
    codes = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    index, numbers = line_dedup.perfect_hash(codes)
    assert sorted(numbers) == list(range(5000)) and (line_dedup.look_up(index, codes) == numbers).all()


def test_strips_are_counted_alike_in_an_array_and_by_sorting(monkeypatch):
    passages = decontaminate.Passages([prose(i, 40).encode() for i in range(5)])
    texts = [(prose(9) + prose(i, 40)[:200] + prose(8)).encode() for i in range(5)] + [b"", b"short"]
    monkeypatch.setattr(decontaminate, "STRIPS_A_HIT", 1 << 40)
    dense = list(passages.matches(texts))
    monkeypatch.setattr(decontaminate, "DENSE_STRIPS", 0)
    assert dense == list(passages.matches(texts)) and {m.text for m in dense} == set(range(5))


def test_benchmark_passages_are_found_with_edits(spark, docs, empty):
    items = [prose(i, 30) for i in range(100, 104)] + [prose(200, 200), "tiny", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    changed = items[1][:40] + "x" + items[1][41:90] + items[1][92:]
    hosts = [prose(1) + items[0].upper() + prose(2), prose(3) + " " + changed, items[4][300:700], prose(4), None, "tiny", items[2].replace(" ", " \n ")]
    found = decontaminate.find_leaks(table(spark, [(i, t, None, None) for i, t in enumerate(hosts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 4), (6, 2)}
    assert {r.edits for r in found if r.doc_id in (0, 6)} == {0} and all(r.start < r.end for r in found)
    assert decontaminate.drop_leaks(docs, benchmark).count() == docs.count()
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == decontaminate.find_leaks(empty, benchmark).count() == 0


def test_partial_quotes_of_a_benchmark_text_are_found_at_any_offset():
    item = prose(300, 200)
    passages = decontaminate.Passages([item.encode(), prose(301, 25)[:130].encode()])
    size = decontaminate.PASSAGE_BYTES + decontaminate.PASSAGE_STEP
    quotes = [f"{prose(i)} {item[i : i + size]} {prose(i + 1)}".encode() for i in range(1, len(item) - size, 37)]
    assert {m.text for m in passages.matches(quotes) if m.item == 0} == set(range(len(quotes)))
    assert [m.item for m in passages.matches([prose(301, 25)[5:125].encode()])] == [1]


def test_quality_counts_equal_brute_force_and_outliers_go(spark, docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality.quality_report(docs).collect():
        text = next(d.text or "" for d in docs.collect() if d.doc_id == r.doc_id)
        words = word.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    # Made-up junk among sound texts.
    rows = [(i, prose(i), "en", "web") for i in range(300)] + [(1000 + i, prose(i).upper().replace(" ", "!! ## "), "en", "web") for i in range(30)]
    mixed = table(spark, rows)
    assert {r.doc_id for r in quality.drop_low_quality(mixed).collect()} == set(range(300))
    assert quality.quality_report(empty).collect() == [] and quality.drop_low_quality(empty).columns == empty.columns


def test_token_counts_equal_the_library(spark, docs, empty):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(VOCABULARY)
    odd = ["it's we'll DON'T", "a<|endoftext|>b", "漢字 ½ 3٣", "x\x1cy\x85z", "ΑΣ İ é", "aaaa" * 30, "!!?? --"]
    rows = docs.union(table(spark, [(100 + i, t, None, None) for i, t in enumerate(odd)]))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    for r in token_counts.count_tokens(rows, VOCABULARY).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 2048)
    assert token_counts.count_tokens(empty, VOCABULARY).collect() == []


def test_chunks_compose_in_any_grouping(monkeypatch):
    transducer = token_counts.Transducer(open(VOCABULARY).read())
    text = "  It's a\tlong-ish text,  with spaces. " * 3
    whole = transducer.tokens(text)
    for size in (1, 3, 10, 37):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
        assert transducer.tokens(text) == whole


def test_secrets_are_found_at_any_depth(spark, docs, empty):
    # Made-up credentials.
    plain = "password = hunter2hunter2"
    key = "AKIA" + "Q7" * 8
    packed = base64.b64encode(gzip.compress(f"deep {key} end".encode())).decode()
    texts = [
        f"x {plain} y", f"see {quote(quote(plain))} there", f"run {packed} now", "".join(f"\\u{ord(c):04x}" for c in plain),
        "token=abc", base64.b64encode(plain.encode()).decode(), "f" * 24, None, "%25" * 50,
    ]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found[0].spans == f"assign:2:{2 + len(plain)}" and found[0].n_decoded == 0
    assert [found[i].n_decoded for i in (1, 2, 3, 5)] == [1, 1, 1, 1] and [found[i].spans for i in (4, 7, 8)] == [""] * 3
    assert found[2].spans == f"access:4:{4 + len(packed)}" and found[6].n_hex == 1
    start, end = map(int, found[1].spans.split(":")[1:])
    assert texts[1][start:end].startswith("password") and texts[1][end - 7 : end] == "hunter2"
    assert secret_scan.scan_secrets(empty).collect() == [] and secret_scan.scan_secrets(docs).count() == docs.count()


def test_secrets_are_found_in_wrapped_and_unprintable_base64():
    # Made-up credentials.
    plain, key = "password = hunter2hunter2", "AKIA" + "Q7" * 8

    def covers(text, blob, kind):
        start = text.index(blob)
        spans = secret_scan.secrets_below(text)
        return bool(spans) and all(k == kind and start <= a < b <= start + len(blob) for a, k, b in spans)

    for sign in ("\xa0", "\ufeff", "\u200d", "\0"):
        blob = base64.b64encode(f"{sign}x {plain}".encode()).decode()
        assert covers(f"see {blob} there", blob, 0)
    for encoding in ("utf-16", "utf-16-le", "utf-16-be"):
        blob = base64.b64encode(f"é {plain}".encode(encoding)).decode()
        assert covers(f"see {blob}\nthere", blob, 0)
    noise = "".join(random.Random(4).choices("ghijklmnop qrstuvwxyz", k=600))
    for width in (64, 76):
        for data in (f"{noise[:40]} {key} {noise}".encode(), gzip.compress(f"{noise} {key} end".encode())):
            whole = base64.b64encode(data).decode()
            blob = "\n".join(whole[i : i + width] for i in range(0, len(whole), width))
            assert covers(f"as a file\n{blob}\nsays", blob, 1)
            assert secret_scan.secrets_below(blob.replace("\n", "\r\n  "))


def test_large_compressed_and_wrapped_data_is_decoded_in_pieces(monkeypatch):
    secret = b" token=madeup123456 "  # made up for the test
    noise = np.random.default_rng(5).bytes(300_000)
    inner = base64.b64encode(noise + secret + noise)
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1 << 17)
    for data in (b"x" * (5 << 20) + secret, inner, b"\n".join(inner[i : i + 76] for i in range(0, len(inner), 76))):
        text = base64.b64encode(gzip.compress(data)).decode()
        assert secret_scan.secrets_below(text) == [(0, 0, len(text))]


def test_wrapped_base64_with_many_possible_beginnings_is_decoded_once_for_each_shift(monkeypatch):
    decoded = []
    decode = base64.b64decode
    monkeypatch.setattr(secret_scan.base64, "b64decode", lambda data: decoded.append(len(data)) or decode(data))
    lines = ["e" + "".join(random.Random(i).choices("ABCdef012", k=1 + i % 18)) for i in range(2000)]
    secret_scan.secrets_below("\n".join(lines))
    assert sum(decoded) <= 8 * sum(map(len, lines))


def test_a_secret_that_stands_twice_is_found_twice():
    # Made-up credentials.
    blob = base64.b64encode(b"x password%3Dhunter22 y").decode()
    text = f"a {blob} b {blob} c"
    second = text.rindex(blob)
    assert secret_scan.secrets_below(text) == [(2, 0, 2 + len(blob)), (second, 0, second + len(blob))]


def test_license_wordings_are_recognised(spark, docs, empty):
    mit = licenses.TEMPLATES["MIT"][-1]
    texts = ["Intro\nReleased under the MIT license\nmore", mit, mit.replace("Software", "Program", 1) + "\n\n" + prose(1), prose(2), None, "All rights reserved. 2020"]
    found = {r.doc_id: {x.license for x in r.licenses} for r in licenses.scan_licenses(table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found == {0: {"MIT"}, 1: {"MIT"}, 2: {"MIT"}, 3: set(), 4: set(), 5: {"LicenseRef-reserved"}}
    assert licenses.scan_licenses(empty).collect() == []


def test_licenses_are_found_inside_lines_and_across_paragraphs():
    known = licenses.Templates(licenses.TEMPLATES)
    for name, breaks in (("MIT", ("The above", "THE SOFTWARE IS")), ("Apache-2.0", ("You may obtain", "http", "Unless")), ("GPL-3.0", ("This program is distributed",))):
        notice = " ".join(licenses.TEMPLATES[name][-1].split())
        for start in breaks:
            notice = notice.replace(start, "\n\n" + start)
        found = licenses.licenses_in(f"{prose(1)}\n\n{notice}\n\n{prose(2)}", known)
        whole = [f for f in found if f["first_line"] == 2 and f["n_lines"] == notice.count("\n") + 1]
        assert {f["license"] for f in found} == {name} and whole and whole[0]["dice"] > 0.95
    lines = {
        "Copyright (c) 2020 Example Inc. All rights reserved.": ["LicenseRef-reserved"],
        "This project is released under the MIT License, see LICENSE for details.": ["MIT"],
        "Our texts, see below, are licensed under CC BY-SA 4.0. Our code is licensed under the ISC License, as is the rest.": ["CC-BY-SA-4.0", "ISC"],
        "All of it is licensed under the Apache License, Version 1.1, as the file says.": [],
    }
    assert {t: [f["license"] for f in licenses.licenses_in(t, known)] for t in lines} == lines


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", "é <\\|x <\\\\| <"), (1, None, None, None),
             (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 5, "a\nb\\n", "x"), (3, 1, "assistant", "b" * 50), (3, 0, "assistant", "a" * 50)]
    frame = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id bigint, turn int, role string, text string, part string")
    for limit in (chat.PART_BYTES, 40):
        chat.PART_BYTES, before = limit, chat.PART_BYTES
        found = {r.conv_id: r for r in chat.conversation_digest(frame).collect()}
        parts = chat.format_conversations(frame).collect()
        chat.PART_BYTES = before
        assert len(found) == 4
        for c, r in found.items():
            own = sorted((t for t in turns if t[0] == c), key=lambda t: (t[1] is not None, t[1] or 0))
            said = "".join(t[3] or "" for t in own if t[2] == "assistant")
            whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
            assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
            assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
            assert r.formatted_chars == sum(len(p.formatted) for p in parts if p.conv_id == c)
    assert chat.conversation_digest(frame.limit(0)).collect() == []


def test_rates_meet_the_weights(spark, docs, empty):
    # Made-up insults mark the toxic texts.
    rows = [(i, prose(i) + (" zzidiot zzscum zzidiot" if i % 10 == 0 else ""), "en" if i % 4 else "de", "web") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(0, 400, 2)] + [(1, None, 1)], "doc_id bigint, quality int, toxic int")
    rates = mixing.document_rates(table(spark, rows), labels, {"en": 0.5, "de": 0.5}).collect()
    held_out = [r for r in rates if r.doc_id % 2]
    assert min(r.rate for r in held_out) > 0.5
    assert max(r.rate for r in rates if r.doc_id % 10 == 0) < 0.5
    total = sum(r.n_tokens for r in rates)
    for d in ("en", "de"):
        assert abs(sum(r.rate * r.n_tokens * r.domains[d] for r in rates) / total - 0.5) < 0.03
    assert all(r.rate >= 0 for r in mixing.document_rates(docs, labels).collect())
    kept = mixing.mixed(docs, labels.limit(0))
    assert kept.columns == [*docs.columns, "rate"] and mixing.document_rates(empty, labels).collect() == []


def test_a_language_far_over_its_weight_keeps_its_documents(spark):
    # Made-up insults mark the toxic texts.
    rows = [(i, prose(i) + (" zzidiot zzscum zzidiot" if i % 10 == 0 else ""), "de" if i % 20 < 9 else "en", "web") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int")
    kept = mixing.mixed(table(spark, rows), labels, {"en": 0.85, "de": 0.15}).collect()
    assert {r.doc_id for r in kept} == {i for i in range(400) if i % 10}
    tokens = Counter()
    for r in kept:
        tokens[r.lang] += r.rate * len(r.text.split())
    assert abs(tokens["de"] / tokens.total() - 0.15) < 0.02


def test_dropping_near_duplicates_keeps_other_texts_of_an_id(spark):
    a, b = prose(1), prose(2)
    rows = [(3, a, None, None), (5, a, None, None), (5, b, None, None), (5, b, None, None), (None, a, None, None)]
    kept = simhash.drop_near_duplicates(table(spark, rows))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (3, a), (5, b), (5, b)])
    assert kept.columns == table(spark, rows).columns


def test_licenses_of_one_family_are_told_apart():
    known = licenses.Templates(licenses.TEMPLATES)
    for name, wordings in licenses.TEMPLATES.items():
        for wording in wordings:
            for text in (wording, f"{prose(1)} {wording} {prose(2)}"):
                assert {f["license"] for f in licenses.licenses_in(text, known)} == {name}, text
    others = {
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"CC-BY-ND-4.0"},
        "Licensed under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1"},
        "Licensed under CC BY 1.0.": set(),
        "Not licensed under the MIT License.": set(),
        "It was never released under the MIT License, but is licensed under the ISC License.": {"ISC"},
        "Not all rights reserved.": set(),
    }
    assert {t: {f["license"] for f in licenses.licenses_in(t, known)} for t in others} == others
