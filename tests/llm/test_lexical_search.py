"""Ranked search against scoring every document by the formula."""

import math
import random
import re

import pytest

from roadlens.llm import lexical_search
from roadlens.llm.lexical_search import benchmark_matches, ranked_documents
from roadlens.sources.tables import load_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, items, top=50):
    terms = {d: TERM.findall((text or "").translate(UPPER)) for d, text in docs}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holders = {}
    for found in terms.values():
        for t in set(found):
            holders[t] = holders.get(t, 0) + 1
    out = set()
    for item, text in items:
        scores = []
        asked = set(TERM.findall((text or "").translate(UPPER)))
        for d, found in terms.items():
            if asked.isdisjoint(found):
                continue
            m, score = 50 + 50 * len(found) * n_docs // n_terms, 0
            for t in asked:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                tf = found.count(t)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:top], 1)}
    return out


def found(result):
    rows = [tuple(r) for r in result.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("item_block", [2000, 7])
def test_random_words(spark, monkeypatch, item_block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 64)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", item_block)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "東京", "A1", "a1", "x_y", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(draw.choices(words, weights, k=n))
    docs = [(i, text(draw.randrange(1, 40))) for i in range(1500)]
    docs += [(5000 + i, docs[0][1]) for i in range(70)]  # more ties than places
    docs += [(9000, None), (9001, ""), (9002, " .,;"), (9003, text(20_000))]
    items = [(i, text(draw.randrange(1, 30))) for i in range(25)] + [(90, None), (91, "?"), (92, "unheard of"), (93, docs[0][1])]
    result = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as rank"),
                              spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert found(result) == by_hand(docs, items)


def test_given_tables(spark, sf0001):
    docs, items = (load_table(spark, sf0001, t).select(k, "text").collect()
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(benchmark_matches(spark, sf0001)) == by_hand([tuple(d) for d in docs], [tuple(i) for i in items])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    for docs, items in ((none, one), (one, none), (none, none)):
        assert ranked_documents(docs, items, item_id="doc_id").count() == 0
