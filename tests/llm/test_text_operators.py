"""Corpus operators on rows built here, against plain versions; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import (decontaminate, exact_dedup, language, line_dedup, main_text, packing, records, secret_scan,
                          simhash)
from roadlens.llm.components import connected_components
from roadlens.llm.tokens import encoder
from roadlens.llm.trie import PatriciaTrie
from roadlens.session import fresh_path

# Columns whose names could clash with those the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, row string, score string, fingerprint string"
ODD = [None, "", " \t\n", "one", "One  one", "a b c d", "a  b\tc\nd", "é ß 日本", "x" * 50_000, "word " * 30_000, "<|endoftext|>"]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s", "r", "q", "f") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD + ODD[:6])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return encoder().tokenizer


def test_trie_spills_and_keeps_every_text():
    draw = random.Random(1)
    texts = [("shared start " * draw.randint(0, 3) + str(draw.randint(0, 300))).encode() for _ in range(2000)] + [b""]
    trie = PatriciaTrie(lambda a, b: a + b, memory_limit=5000)
    for text in texts:
        trie.insert(text, 1, len(text))
    assert trie.files
    found = list(trie.items())
    assert len(found) == len(set(texts)) and dict(found) == {t: texts.count(t) for t in set(texts)}


def test_exact_duplicates(odd, empty):
    texts = ODD + ODD[:6]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(odd).collect()}
    for i, text in enumerate(plain):
        first = plain.index(text)
        assert found[i][1:] == (first, plain.count(text), i == first, hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.without_duplicates(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {plain.index(t) for t in plain}
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_repeated_rows_leave_one(spark):
    docs = table(spark, ["same", "same", "same", "other"], ids=[5, 5, None, None])
    assert sorted(r.text for r in exact_dedup.without_duplicates(docs).collect()) == ["other", "same"]


def test_near_duplicates_match_all_pairs(spark, empty):
    draw = random.Random(2)
    base = [" ".join(draw.choices("abcdefghij", k=300)) for _ in range(8)]
    texts = base + [t + " z" * k for t in base for k in (1, 2)] + ODD
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(table(spark, texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    kept = simhash.one_per_group(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == empty.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {500: 500}


def test_tokens_equal_the_library(tokenizer):
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "Word", "'s", "'", "é", "\xa0", "12", "!", "\x1c", "日本", "<|endoftext|>", "\r\n", ","]
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(3000)]:
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder().encode(text) == expected, repr(text)


def ids_of(tokenizer, text, end):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_records_round_trip(spark, odd, empty, tokenizer, tmp_path):
    folder = f"file://{tmp_path}/records"
    manifest = records.write_records(odd, folder)
    rows = sorted(records.read_records(manifest, folder).collect(), key=lambda r: r.start)
    start = 0
    for i, (row, text) in enumerate(zip(rows, ODD + ODD[:6])):
        ids = ids_of(tokenizer, text, records.END_ID)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (i, start, len(ids) // 4, ids)
        start += len(ids) // 4
    file = manifest.orderBy("part").first()
    third = records.read_at(folder, file.file, file.width, 3).astype("<u4").tobytes()
    assert third == ids_of(tokenizer, ODD[3], records.END_ID)
    path = tmp_path / "records" / file.file
    path.write_bytes(path.read_bytes()[:-1] + b"?")
    with pytest.raises(Exception, match="damaged"):
        records.read_records(manifest, folder).collect()
    assert records.read_records(records.write_records(empty, folder), folder).count() == 0


def test_windows_hold_everything_and_fill_up():
    draw = random.Random(4)
    for _ in range(50):
        sizes = [draw.randint(1, 2048) for _ in range(draw.randint(1, 200))]
        found = packing.windows(sizes, 2048)
        assert len(found) == -(-sum(sizes) // 2048) and all(sum(n for *_, n in w) <= 2048 for w in found)
        for i, size in enumerate(sizes):
            at = 0
            for start, length in sorted((s, n) for w in found for j, s, n in w if j == i):
                assert start == at
                at += length
            assert at == size


def test_packed_documents_are_whole(odd, empty, tokenizer):
    rows = packing.packed(odd).collect()
    for i, text in enumerate(ODD + ODD[:6]):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == ids_of(tokenizer, text, packing.END_ID)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= packing.WINDOW and packing.packed(empty).count() == 0


def test_languages_of_held_out_documents(spark, empty):
    draw = random.Random(5)
    sounds = {"en": ["the", "ing", "wh", "ou"], "de": ["sch", "ung", "ü", "ei"], "es": ["ción", "ñ", "ll", "os"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(draw.choices(list(sounds), k=400))]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.row.doc_id: r for r in language.identified(docs, language.train(docs.filter(~language.held_out()))).collect()}
    tested = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert sum(found[i].lang_pred == lang for i, _, lang in tested) > 0.98 * len(tested)
    assert [found[i][2:] for i in (900, 901)] == [("und", 0.0, True)] * 2
    assert language.in_known_language(spark, docs).columns == docs.columns
    assert language.in_known_language(spark, empty).count() == 0


@pytest.mark.parametrize("known", [["en"], ["en", "de"], ["en", "de", "es"]])
def test_texts_in_an_unknown_language_are_rejected(spark, known):
    draw = random.Random(11)
    sounds = {"en": ["the", "ing", "wh", "ou"], "de": ["sch", "ung", "ü", "ei"], "es": ["ción", "ñ", "ll", "os"],
              "fr": ["eau", "qu", "é", "ment"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(draw.choices(list(sounds), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.filter(F.col("lang").isin(known) & ~language.held_out()))
    found = language.identified(docs.filter(language.held_out()), model).collect()
    wrong = [r for r in found if r.rejected != (r.row.lang not in known)]
    assert len(found) > 150 and len(wrong) <= 0.02 * len(found)


def test_lines_over_the_share_go(spark, odd, empty):
    texts = [f"menu\nown {i}\n\n{'rare' if i < 2 else 'x' + str(i)}" for i in range(40)] + [None]
    rows = {r.row.doc_id: r for r in line_dedup.without_boilerplate(table(spark, texts)).collect()}
    assert rows[0].text == "own 0\n\nrare" and rows[9].text == "own 9\n\nx9" and rows[9].n_dropped == 1
    assert rows[40][1:] == (None, 0, 0)
    assert line_dedup.without_boilerplate(odd).count() == odd.count() and line_dedup.without_boilerplate(empty).count() == 0


def test_a_small_host_loses_its_menu(spark):
    texts = [f"menu\nown {i}\n{'twice' if i < 2 else i}" for i in range(5)]
    rows = {r.row.doc_id: r.text for r in line_dedup.without_boilerplate(table(spark, texts)).collect()}
    assert rows == {i: f"own {i}" + (f"\n{i}" if i >= 2 else "") for i in range(5)}


def test_pattern_spans():
    key = "AKIA" + "Z9" * 8
    text = f'é Password: "abc123" token=short secret = abc {key} {"ab" * 12} {"ab" * 11}'
    spans = {(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in secret_scan.pattern_spans(text)}
    assert spans == {("assign", 'Password: "abc123'), ("access", key), ("hex", "ab" * 12)}


def test_tagger_adds_what_looks_alike(spark, empty):
    draw = random.Random(6)
    value = lambda: "".join(draw.choices("0123456789abcdefXYZ", k=40))
    prose = lambda: " ".join(draw.choices(["plain", "words", "stand", "here", "and", "there"], k=30))
    texts = [f'{prose()} token = "{value()}" {prose()}' if i % 2 else prose() for i in range(200)]
    unseen = value()
    docs = table(spark, texts + [f'{prose()} auth_key = "{unseen}" {prose()}', None])
    found = {r.doc_id: r.secrets for r in secret_scan.found_secrets(docs, secret_scan.train(docs)).collect()}
    assert [docs.filter("doc_id = 200").first().text[s.start:s.end] for s in found[200]] == [unseen]
    assert not found[0] and not found[201] and {s.kind for s in found[1]} == {"assign"}
    assert secret_scan.train(empty) is None and secret_scan.found_secrets(empty, None).count() == 0


def test_viterbi_equals_trying_all_labels():
    from itertools import product
    draw = np.random.default_rng(7)
    for _ in range(200):
        tagger = secret_scan.SecretTagger(np.zeros((6, 2, 3)), np.zeros((4, 3)), draw.normal(size=(3, 3)))
        scores = draw.normal(0, 6, (5, 3))
        total = lambda y: sum(scores[i, v] for i, v in enumerate(y)) + sum(tagger.pairs[a, b] for a, b in zip((0, *y), (*y, 0)))
        best = max(product(range(3), repeat=5), key=total)
        assert tagger.tags(scores) == {i: v for i, v in enumerate(best) if v}


PAGE = """<html><head><title>x</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use
cookies</div><nav><a href=/>home</a></nav><div class="{name}"><h1>T &amp; U</h1><div class="section"><p>One <a href=x>link</a>
two<br>three<ul><li>a<li>b</ul></div><p>After <i>it</i>all.</p><form>name <input></form><script>var a = "</p>";</script></div>
<section class="comments"><p>a reader says something quite long indeed here</p></section><footer>end</footer></body></html>"""


def test_main_text_of_a_host(spark):
    rows = [(i, f"https://www.Site.example/{i}", PAGE.format(name=f"content post{i}")) for i in range(5)]
    rows += [(5, "https://site.example/x", "<p>only this"), (6, None, None), (7, "no url", "")]
    found = {r.row.page_id: r.text for r in main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "T & U\n\nOne link two three\n\na\n\nb\n\nAfter itall." and found[5] == "only this"
    assert len(set(found[i] for i in range(5))) == 1 and found[6] == found[7] == ""


def test_main_text_of_a_host_with_two_templates(spark):
    article = "A sentence of the article that goes on for a while. " * 20
    foot = f"<footer>{'Terms and addresses. ' * 40}</footer></body>"
    usual = f'<body><div class="content"><p>{article}</p></div>{foot}'
    other = f'<body><div class="content"><p>A teaser.</p></div><div class="story"><p>{article}</p></div>{foot}'
    rows = [(i, f"{site}{i}", usual if i % 5 else other) for site in ("https://site.example/", "") for i in range(10)]
    found = main_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 20 and all(r.text == article.strip() for r in found)


def test_edited_passages_are_found(spark, empty):
    draw = random.Random(8)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(3000)]
    items = [" ".join(draw.choices(words, k=draw.randint(20, 60))) for _ in range(30)]
    texts, wanted = [], set()
    for i in range(300):
        body = draw.choices(words, k=200)
        if i % 3 == 0:
            item = draw.randrange(30)
            passage = items[item].upper().split()
            for at in draw.sample(range(len(passage)), len(passage) // 12 if i % 2 else 0):
                passage[at] = "changed"
            body[50:50] = passage
            wanted.add((i, item))
        texts.append(" ".join(body))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_passages(table(spark, texts + ODD), benchmark, block_chars=3000).collect()}
    assert found <= wanted and {w for w in wanted if w[0] % 2 == 0} <= found and len(found) >= 0.9 * len(wanted)
    clean = decontaminate.without_leaks(table(spark, texts), benchmark)
    assert clean.columns == empty.columns and {r.doc_id for r in clean.collect()} == set(range(300)) - {
        r.doc_id for r in decontaminate.leaked_passages(table(spark, texts), benchmark).collect()}
    assert decontaminate.leaked_passages(empty, benchmark).count() == 0
    assert decontaminate.leaked_passages(table(spark, texts[:3]), benchmark.limit(0)).count() == 0


def test_every_passage_within_the_limit_is_found():
    draw = random.Random(10)
    words = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(3000)]
    items = [draw.choices(words, k=size) for size in [*range(5, 60), 300, 1000]]
    index = decontaminate.ItemIndex([(i, " ".join(item)) for i, item in enumerate(items)], 0.8)
    for number, item in enumerate(items):
        edits = len(item) // 5
        spread = list(item)
        for at in sorted(draw.sample(range(len(item)), edits), reverse=True):
            spread[at:at + 1] = draw.choice([[], ["changed"], [spread[at], "added"]])
        even = [w if i % 5 != 4 else "changed" for i, w in enumerate(item)]
        for passage in (item, spread, even, ["changed"] * edits + item[edits:], item[edits:], item[:len(item) - edits]):
            text = [*draw.choices(words, k=50), *passage, *draw.choices(words, k=50)]
            found = index.matches(np.array([index.numbers[w] for w in text]), np.array([0, len(text)]))
            assert (0, number) in found and found[0, number][0] <= edits, (len(item), passage)


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Emma?", "水的沸点是多少", "世界上最高的山峰叫什么名字"]
    texts = ["so who wrote Emma, then", "who really wrote Emma", "问题：水的沸点是多少？", "水的冰点是多少", "a 世界上最高的山峰叫什么名称 b"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.leaked_passages(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance, texts[r.doc_id][r.start:r.end]) for r in found} == {
        (0, 0, 0, "who wrote Emma,"), (2, 1, 0, items[1]), (3, 1, 1, texts[3]), (4, 2, 1, "世界上最高的山峰叫什么名")}


def test_edit_span_is_exact():
    draw = np.random.default_rng(9)
    for _ in range(300):
        item, text = draw.integers(0, 4, draw.integers(1, 7)), draw.integers(0, 4, draw.integers(0, 9))
        def distance(a, b):
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                last, row[0] = row[0], i
                for j, y in enumerate(b, 1):
                    last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
            return row[-1]
        best = min(distance(item, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        found, start, end = decontaminate.edit_span(item, text)
        assert found == best == distance(item, text[start:end])


@pytest.mark.parametrize("named", ["elementor-widget elementor-widget-text-editor", "notice-of-sale", "post-share-wrap"])
def test_one_word_of_a_class_drops_no_article(named):
    article = "A sentence of the article that goes on for a while. " * 20
    links = "".join(f'<a href="/{i}">Another page</a> ' for i in range(9))
    html = (f'<body><div class="menu">{links}</div><div class="{named}"><h1>Title</h1><p>{article}</p>'
            f'<div class="share">{links}</div></div><div class="cookie-notice">We use cookies.</div>'
            f'<div class="comments"><p>{"I do not agree with this. " * 30}</p></div></body>')
    assert main_text.main_text(html, None) == f"Title\n\n{article.strip()}"


def test_deeply_nested_page():
    html = "".join(f"<div class='a{i}b c'>" for i in range(6000)) + "<p>Deep down.</p>" + "</div>" * 3000 + "<p>Halfway.</p>"
    tracemalloc.start()
    assert "Deep down." in main_text.main_text(html, None)
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()


def test_pages_of_an_empty_table_and_repeated_pages(spark):
    schema = "page_id long, url string, html string, host string, path string"
    page = (1, "https://a.example/", "<p>Twice.</p>" + "<p>A very long page. </p>" * 20_000, "x", "y")
    assert main_text.extracted(spark.createDataFrame([], schema)).count() == 0
    found = main_text.extracted(spark.createDataFrame([page, page], schema)).collect()
    assert [r.text.count("\n\n") for r in found] == [20_000, 20_000] and found[0].row.host == "x"


def test_helper_names_in_documents(spark):
    """Documents may have columns named like those that the operators join on."""
    docs = table(spark, ["one two three four"] * 2 + ["another text that stands alone"]).selectExpr(
        "*", "'a' as _id", "'b' as _key", "'c' as _leak", "'d' as file")
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == {0, 2}
    benchmark = spark.createDataFrame([(1, "another text that stands alone")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {0, 1}


def test_records_are_read_by_many_tasks(spark, tmp_path):
    docs = table(spark, [f"text {i}" for i in range(400)]).repartitionByRange(6, "doc_id")
    manifest = records.write_records(docs, str(tmp_path))
    assert records.read_records(manifest, str(tmp_path)).rdd.getNumPartitions() == manifest.count()


def test_tagger_finds_secrets_without_a_known_cue(spark):
    # Made-up secrets and records for the test.
    draw = random.Random(12)
    value = lambda: "".join(draw.choices("0123456789abcdefghijkXYZKLM", k=40))
    prose = lambda: " ".join(draw.choices(["plain", "words", "stand", "here", "and", "there", "on 12.05.2021,", "at 10:30",
                                           "room 214", "https://site.example/page-7"], k=40))
    learned = [f'{prose()} {draw.choice(["token", "api_key", "secret"])} = "{value()}" {prose()}' if i % 2 else prose()
               for i in range(400)]
    tagger = secret_scan.train(table(spark, learned))
    hidden = [value() for _ in range(50)]
    texts = [f'{prose()} {draw.choice(["label", "value", "field"])} = "{v}" {prose()}' for v in hidden]
    found = {r.doc_id: r.secrets for r in secret_scan.found_secrets(
        table(spark, texts + [prose() for _ in range(200)]), tagger).collect()}
    hit = sum(any(texts[i][s.start:s.end] == v for s in found[i]) for i, v in enumerate(hidden))
    assert hit >= 45 and not any(found[i] for i in range(50, 250))
