"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campusflow.llm import (decontaminate, language_model, licenses, main_text, near_duplicates,
                            personal_data, piece_tokenizer, quality, repeats, secret_scan, words)
from campusflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, license string, source string"
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return FOLDED.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def made_texts():
    """Made-up texts: random words, copies, edits, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéñ", k=draw.randint(1, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(30, 160))) for _ in range(40)]
    edited = [" ".join("changed" if i == 20 else w for i, w in enumerate(t.split()))
              for t in base[:8]]
    passage = " ".join(draw.choices(words, k=30))
    shared = [f"{t}\n{passage}. {t[:50]}" for t in base[10:16]]
    odd = [None, "", " \n ", "one", "two words", "é" * 5000, base[3], base[3],
           "Same line\nSame line\nSame line", "x " * 60]
    return base + edited + shared + odd


@pytest.fixture(scope="module")
def rows():
    texts = made_texts()
    ids = list(range(len(texts)))
    ids[5] = ids[6]
    ids[12] = None
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The column ``license`` clashes with a result column.
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rank(i):
    return near_duplicates.LAST_ID if i is None else i


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl-3"}, 0)
    assert licenses.evaluate("MIT AND (Apache-2.0 OR GPL-2.0-or-later)")[1] == 0
    assert licenses.evaluate("MIT AND GPL-2.0 WITH Classpath-exception-2.0")[1] == 1
    assert licenses.evaluate("(MIT OR")[1] is None
    assert licenses.evaluate("Apache-2.0 and then prose") == ({"apache-2"}, 0)
    assert licenses.evaluate("MIT and the rest is prose") == ({"mit"}, 0)
    assert licenses.evaluate("MIT with some changes") == ({"mit"}, 0)


def test_license_scan(spark, empty):
    texts = ["Under the MIT\nLicense. cc-by-nc; under the mit license", None, "no licence",
             "// SPDX-License-Identifier: Apache-2.0 OR MIT\n"]
    found = [r.license for r in licenses.scan_licenses(
        spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA))
        .orderBy("doc_id").collect()]
    assert [(p.word, p.label) for p in found[0].places] == [(0, "mit"), (4, "cc-by-nc"),
                                                            (7, "mit")]
    assert (found[1].n_words, found[1].labels, found[1].score) == (0, [], 0.0)
    assert (found[3].labels, found[3].restriction, found[3].score) == (["apache-2", "mit"], 0, 1)
    assert licenses.scan_licenses(empty).count() == 0


def test_tokens_equal_the_library(docs, rows, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    model = piece_tokenizer.read_model(path)
    coded = piece_tokenizer.decode(piece_tokenizer.encode(docs, model), model).collect()
    assert len(coded) == len(rows)
    for r in coded:
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)
    encoder = piece_tokenizer.Encoder(piece_tokenizer.Vocabulary(model))
    draw = random.Random(1)
    parts = ["a", "th", "in", " ", "  ", "\n", "\r", "▁", "é", "中", "1", "ing", " " * 17, "aaaa"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    ids, counts = encoder.encode(piece_tokenizer.pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == \
        library.encode(texts, add_eos=True)
    assert piece_tokenizer.encode(empty, model).count() == 0


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_benchmark_windows(spark, docs, rows, block_bytes):
    texts = made_texts()
    items = [(1, " ".join(texts[2].split()[5:25]).upper()), (20, "two, words!"), (3, None),
             (4, ""), (None, " ".join(texts[4].split()[:12])), (10, texts[2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        words = folded(text)
        n = min(len(words), 10)
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(i)
    expected = Counter()
    for i, text in rows:
        words, hit, ids = folded(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(words[k:k + n])]
        expected[i, len(words), len(hit), tuple(sorted(str(x) for x in ids - {None}))] += 1
    found = decontaminate.scan_benchmark(docs, benchmark, block_bytes=block_bytes).collect()
    assert expected == Counter(
        (r.doc_id, r.benchmark_hits.n_words, sum(s.end - s.start for s in r.benchmark_hits.spans),
         tuple(r.benchmark_hits["items"])) for r in found)


def test_benchmark_passages_are_cut(spark):
    passage = "p q r s t u v w x y"
    texts = [f"Keep, this {passage} and that; too many words to drop it all", passage, None, "ok"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = decontaminate.remove_benchmark(
        docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in clean.collect()} == {
        0: "Keep, this  and that; too many words to drop it all", 2: None, 3: "ok"}


def test_quality_counts_and_votes(docs, rows, empty):
    judged = quality.judge(docs).collect()
    expected = Counter()
    for i, text in rows:
        words = PLAIN.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) for j in range(3)
                 if runs[tuple(words[k:k + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if PLAIN.search(x)]
        expected[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)),
                 len(again)] += 1
    assert expected == Counter((r.doc_id, q.n_words, q.word_chars, q.n_dup_lines,
                                q.n_repeat_words) for r in judged for q in [r.quality])
    assert all(r.quality.n_words >= 50 for r in judged if r.quality.kept)
    assert quality.judge(empty).count() == 0


def test_votes_recover_hidden_accuracies():
    draw = random.Random(3)
    patterns, truth = Counter(), {}
    for _ in range(20000):
        good = draw.random() < 0.8
        votes = tuple(None if draw.random() < 0.3 else int((draw.random() < a) == good)
                      for a in (0.95, 0.9, 0.8, 0.6))
        patterns[votes] += 1
        truth.setdefault(votes, Counter())[good] += 1
    model = quality.fit_votes(list(patterns.items()), list("abcd"))
    right = 0
    for votes, seen in truth.items():
        odds = model.prior + sum(model.weights[n][v] for n, v in zip("abcd", votes, strict=True)
                                 if v is not None)
        right += seen[odds > 0]
    assert right / 20000 > 0.9
    strength = [model.weights[n][1] - model.weights[n][0] for n in "abcd"]
    assert strength == sorted(strength, reverse=True)


def test_language_model_scores(docs, rows, empty):
    texts = [folded(t) for _, t in rows]
    single = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip(t, t[1:], strict=False))
    expected = []
    for (i, _), words in zip(rows, texts, strict=True):
        total = 0.0
        for k, w in enumerate(words):
            if k and pairs[words[k - 1], w] > 1:
                total += math.log((pairs[words[k - 1], w] - 1) / (single[words[k - 1]] - 1))
            else:
                total += math.log(0.4 * max(single[w] - 1, 1) / sum(single.values()))
        expected.append((rank(i), len(words), total / len(words) if words else 0))
    found = [(rank(r.doc_id), r.n_words, r.score or 0) for r in
             language_model.score_documents(docs, block_bytes=3000).collect()]
    assert np.allclose(sorted(found), sorted(expected))
    assert language_model.score_documents(empty).count() == 0


def test_repeats(docs, rows, empty):
    texts = [PLAIN.findall(t or "") for _, t in rows]
    first = {}
    for (i, _), words in zip(rows, texts, strict=True):
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, rank(None)), rank(i))
    expected = Counter()
    for (i, _), words in zip(rows, texts, strict=True):
        cut = {k + j for k in range(len(words) - 12) for j in range(13)
               if first[tuple(words[k:k + 13])] < rank(i)}
        expected[i, len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)] += 1
    found = repeats.remove_repeats(docs, block_bytes=3000).collect()
    assert sum(n for (_, cut, _), n in expected.items() if cut) > 10
    assert expected == Counter((r.doc_id, r.n_removed, r.kept) for r in found)
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        n = min(5, len(words))
        if n:
            runs = frozenset(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
            sets[text] = (min(rank(i), sets.get(text, (rank(None),))[0]), runs)
    texts = list(sets)
    label = {t: sets[t][0] for t in texts}
    links = {t: [u for u in texts if u != t and len(sets[t][1] & sets[u][1])
                 >= 0.8 * len(sets[t][1] | sets[u][1])] for t in texts}
    for _ in texts:
        label = {t: min([label[t], *(label[u] for u in links[t])]) for t in texts}
    expected = Counter((rank(i), label.get(t, rank(i)), len(links.get(t, []))) for i, t in rows)
    found = near_duplicates.near_duplicates(docs).collect()
    assert any(links.values())
    assert expected == Counter((rank(r.doc_id), rank(r.class_id), r.n_links) for r in found)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_personal_data_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": all(int(p) <= 255 for p in text.split("."))
                if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": 9 <= len(digits) <= 15}[kind]

    draw = random.Random(2)
    parts = ["1", "2", "55", "9", ".", "-", " ", "@", "a", "b.", "+", "(", ")", "4111111111111111",
             "é", "\n", ".com", "10.0.0.1", "x" * 70]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 25)))
        assert personal_data.pattern_spans(text) == [
            (k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text)
            if valid(k, m.group())]


def test_names_of_any_length_before_an_at_sign():
    text = "(" + "a" * 1_000_000 + ")b@c.example " + "d" * 1_000_000 + "@e.example"
    start = time.perf_counter()
    assert personal_data.pattern_spans(text) == [
        ("email", 1_000_002, 1_000_013), ("email", 1_000_014, len(text))]
    assert time.perf_counter() - start < 5


def test_fingerprints_of_long_words():
    """Letters in a pattern whose values cancel out in polynomials modulo a power of two."""
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = pa.array([pattern, pattern.translate({97: 98, 98: 97}), "a b ab ba", pattern + " x"])
    found = [h for table in words.word_tables(texts) for h in table.hashes().tolist()]
    assert len(set(found)) == 7 and found[0] == found[6]


def test_personal_data_model(spark):
    # Made-up numbers: half of them lack a valid check digit.
    draw = random.Random(4)
    numbers = ["".join(draw.choices("0123456789", k=16)) for _ in range(600)]
    texts = [f"pay with {n} or write to me{i}@mail.example now" for i, n in enumerate(numbers)]
    texts += [None, "", "in 2019 about 123456 people came"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = personal_data.train(personal_data.training_texts(docs))
    found = {r.doc_id: r.personal_data for r in
             personal_data.find_personal_data(docs, weights).collect()}
    cards = [any(s.kind == "card" and s.end - s.start == 16 for s in found[i]) for i in range(600)]
    assert sum(cards) >= 570
    assert found[600] == found[601] == found[602] == []


def test_secrets(spark):
    forest = secret_scan.train_forest(secret_scan.made_findings(spark))
    # Made-up credentials and look-alikes.
    digest = hashlib.sha256(b"made up").hexdigest()[:40]
    texts = [f'set token = "{digest}" here', f"see commit {digest} there", None, "",
             "order 1234567890123456 came"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.is_secret for r in secret_scan.scan_secrets(docs, forest).collect()}
    assert found == {0: True, 1: False, 4: False}
    clean = secret_scan.redact_secrets(docs, forest).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ['set token = "[secret]" here', *texts[1:]]


def test_main_text(spark):
    pages = [(k, f"http://site.example/{k}", f"<ul><li>Home<li>News</ul><div><p>Story {k} &amp; "
              f"more\n <b>text</b> {k * 7}<p>end {k}</div><div>All rights</div>")
             for k in range(40)]
    pages += [(50, None, "<nav>x</nav><article><h1>T</h1>a<br>b<div class='ad'>no</div></article>"
               "<p>out"), (51, "u", None), (52, "u", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 & more text 21\n\nend 3"
    assert (found[50], found[51], found[52]) == ("T\n\na b", "", "")


def test_copies_of_a_page_are_no_frame(spark):
    def page(k):
        return "".join(f"<p>Story {k} part {i}</p>" for i in range(5)) + "<div>All rights</div>"

    pages = [(k, f"http://site.example/{k}", page(k)) for k in range(20)]
    pages += [(100 + k, f"http://site.example/copy{k}", page(0)) for k in range(400)]
    pages += [(1000 + k, "http://single.example/", page(7)) for k in range(3)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for k, story in ((3, 3), (0, 0), (499, 0)):
        assert found[k] == "\n\n".join(f"Story {story} part {i}" for i in range(5))
    assert found[1001].startswith("Story 7 part 0\n\nStory 7 part 1")


def test_secrets_assigned_without_quotes(spark):
    forest = secret_scan.train_forest(secret_scan.made_findings(spark))
    # Made-up credentials.
    digest = hashlib.sha256(b"made up too").hexdigest()[:40]
    texts = [f"TOKEN={digest}", f"export API_KEY={digest}\nexport HOME=/root",
             f"see https://site.example/list?token={digest}&page=2", f"commit={digest}"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.name, r.value): r.is_secret
             for r in secret_scan.scan_secrets(docs, forest).collect()}
    assert found == {(0, "token", digest): True, (1, "api_key", digest): True,
                     (2, "token", digest): True, (3, "commit", digest): False}
    clean = secret_scan.redact_secrets(docs, forest).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [t.replace(digest, "[secret]") for t in texts[:3]] + texts[3:]


def test_secrets_of_any_length_and_characters(spark):
    forest = secret_scan.train_forest(secret_scan.made_findings(spark))
    # Made-up passwords and what is often taken for one.
    secrets = {'password = "hT7k!q2"': "hT7k!q2", "db_password='Zr4&pW9!xK'": "Zr4&pW9!xK",
               'passphrase: "correct horse battery staple"': "correct horse battery staple",
               "PASSWORD=aK3&m!9Qz": "aK3&m!9Qz", '{"password": "xkqvtrwm"}': "xkqvtrwm"}
    others = ["password: string", "token = config.get(", "the key: first", "api_key=<token>"]
    texts = [*secrets, *others]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {texts[r.doc_id]: (r.value, r.is_secret)
             for r in secret_scan.scan_secrets(docs, forest).collect()}
    assert {t: found[t] for t in secrets} == {t: (v, True) for t, v in secrets.items()}
    assert [found[t][1] for t in others] == [False] * 4
    clean = secret_scan.redact_secrets(docs, forest).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [t.replace(v, "[secret]") for t, v in secrets.items()] + others


def test_site_frame_inside_articles(spark):
    pages = [(k, f"http://site.example/{k}", f"<article><h1>Title</h1><p>Story {k} begins with a "
              f"long sentence</p><p>and ends {k}</p><p>Get our letter</p><div><p>By the staff</div>"
              "</article>") for k in range(20)]
    # Edited copies of one article are no frame.
    pages += [(100 + k, f"http://copies.example/{k}", "<article><h1>One</h1><p>The same long story"
               f"</p><p>edit {k}</p></article>") for k in range(9)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[4] == "Title\n\nStory 4 begins with a long sentence\n\nand ends 4"
    assert found[104] == "One\n\nThe same long story\n\nedit 4"


def test_headings_that_articles_share(spark):
    """Made-up recipes of one site."""
    def parts(k):
        return ["Ingredients", f"{k} eggs", f"{k + 3} spoons of flour", "Method", f"Stir {k} times",
                "Season to taste", f"Bake for {k + 9} minutes"]

    tags = ["h2", "li", "li", "h2", "p", "p", "p"]
    pages = [(k, "http://food.example/", f"<article><h1>Dish {k}</h1>" + "".join(
        f"<{t}>{x}</{t}>" for t, x in zip(tags, parts(k), strict=True))
        + "<p>Join our letter</p></article>") for k in range(20)]
    # A page of very deeply nested elements.
    pages.append((99, "http://deep.example/", "<div>" * 20_000 + "Deep"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n\n".join([f"Dish {k}", *parts(k)]) for k in range(20)} | {99: "Deep"}


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'>{}<div class='sidebar'>Other</div></div>",
    "<div class='content no-sidebar'>{}</div><div class='site-footer'>Rights</div>",
    "<div class='with-header'><div class='page-header'>Site</div>{}</div>",
    "<form id='page'>{}<div class='cookie-banner'>Accept</div></form>",
    "<div class='sidebar'>{}</div>",
    "{}<div class='comments'>A comment that is longer than all of the story above it</div>",
    "{}<form>Your name</form>"])
@pytest.mark.parametrize("story", ["<article><p>The story of the page</article>",
                                   "<div><p>The story of the page</div>"])
def test_wrappers_of_a_page_are_no_frame(page, story):
    blocks = main_text.parse_page(page.format(story))["blocks"]
    assert [b["text"] for b in blocks] == ["The story of the page"]


def test_texts_unlike_the_first_of_a_large_bucket_are_linked(spark, monkeypatch):
    """Made-up signatures of pairs that agree within a pair; all share 58 places, too few to
    be like each other, but enough to stay in one bucket."""
    monkeypatch.setattr(near_duplicates, "DEPTH", 1)
    monkeypatch.setattr(near_duplicates, "runs_needed", lambda: 1)
    pairs = 300
    for start in range(0, 96, 24):
        values = np.random.default_rng(start).integers(0, 1 << 16, (pairs, 96), dtype=np.uint16)
        values[:, (start + np.arange(58)) % 96] = 7
        texts = spark.createDataFrame([(2 * i + k, bytearray(values[i].tobytes()))
                                       for i in range(pairs) for k in range(2)],
                                      "id long, signature binary")
        links = near_duplicates.loose_links(texts).collect()
        assert {(r.a, r.b) for r in links} == {(2 * i, 2 * i + 1) for i in range(pairs)}


def test_similar_texts_that_the_random_splits_part_are_linked(spark, monkeypatch):
    """Made-up texts in pairs that are just similar enough; all open with the same words."""
    monkeypatch.setattr(near_duplicates, "runs_needed", lambda: 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    opening = [f"open{k}" for k in range(12)]
    rows = []
    for i in range(150):
        words = opening + [f"w{i}x{k}" for k in range(37)]
        # 45 runs of five words; the second text lacks five of them and has five others.
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(
            words[:30] + ["changed"] + words[31:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.class_id, r.n_links)
             for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(i, i - i % 2, 1) for i, _ in rows}
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 300, 2))


def test_connected_copies_are_not_linked_again(spark):
    """Made-up signatures: copies of one, each with eight other values, and a pair unlike them."""
    size = 600
    rng = np.random.default_rng(5)
    values = np.repeat(rng.integers(0, 1 << 16, (1, 96), dtype=np.uint16), size, axis=0)
    for row in values:
        row[rng.choice(96, 8, replace=False)] = rng.integers(0, 1 << 16, 8)
    pair = rng.integers(0, 1 << 16, (1, 96), dtype=np.uint16).repeat(2, axis=0)
    texts = spark.createDataFrame(
        [(i, bytearray(v.tobytes())) for i, v in enumerate(np.concatenate([values, pair]))],
        "id long, signature binary")
    links = {(r.a, r.b) for r in near_duplicates.loose_links(texts).collect()}
    assert len(links) < 3 * size
    groups = connected_components(spark.createDataFrame(sorted(links), "a long, b long"))
    assert {(r.id, r.component) for r in groups.collect()} == {
        (i, 0 if i < size else size) for i in range(size + 2)}
    assert near_duplicates.loose_links(texts, groups, range(4)).isEmpty()


def test_few_unlike_texts_do_not_split_a_bucket_of_copies_again(spark, monkeypatch):
    """Made-up signatures: copies of one, already connected, and two equal ones that share a third of
    the places with them."""
    @F.udf("array<long>")
    def split_again(node, signature):
        raise AssertionError("split again")

    monkeypatch.setattr(near_duplicates, "_splitter", lambda: split_again)
    size = 300
    values = np.random.default_rng(5).integers(0, 1 << 16, (2, 96), dtype=np.uint16)
    values[1, :36] = values[0, :36]
    texts = spark.createDataFrame([(i, bytearray(values[int(i >= size)].tobytes()))
                                   for i in range(size + 2)], "id long, signature binary")
    groups = spark.createDataFrame([(i, 0) for i in range(size)], "id long, component long")
    links = near_duplicates.loose_links(texts, groups, range(32)).collect()
    assert {(r.a, r.b) for r in links} == {(size, size + 1)}
