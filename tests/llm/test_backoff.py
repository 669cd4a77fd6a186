"""Backoff scores against a plain count over the same words."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.llm import backoff
from roadlens.llm.backoff import scored


def plain_scores(texts: dict, order: int) -> dict:
    docs = {key: (text or "").lower().split() for key, text in texts.items()}
    counts = Counter(tuple(words[max(0, i - n + 1):i + 1]) if i >= n - 1 else (None,) * (n - 1 - i) + tuple(words[:i + 1])
                     for words in docs.values() for i in range(len(words)) for n in range(1, order + 1))
    total = sum(map(len, docs.values()))

    def score(gram: tuple) -> float:
        if len(gram) == 1:
            return counts[gram] / total
        context = gram[:-1]
        if counts[gram] >= 2 and context[-1] is not None:
            return counts[gram] / counts[context]
        return 0.4 * score(gram[1:])

    out = {}
    for key, words in docs.items():
        padded = [None] * (order - 1) + words
        logs = [math.log(score(tuple(padded[i:i + order]))) for i in range(len(words))]
        out[key] = sum(logs) / len(logs) if logs else None
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, order):
    texts = {1: "the cat sat on the mat", 2: "The cat sat on a hat", 3: None, 4: "  ", 5: "the cat sat", 6: "zebra"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in scored(docs, order=order).collect()}
    expected = plain_scores(texts, order)
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (pytest.approx(value) if value is not None else None)


def test_two_words_of_context_count_by_default(spark):
    texts = {1: "a b c", 2: "a b c", 3: "x b d", 4: "x b d", 5: "a b d"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in scored(docs).collect()}
    assert found == pytest.approx(plain_scores(texts, 3)) and found != pytest.approx(plain_scores(texts, 2))


def test_empty_table(spark):
    assert scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_blocks_and_repeated_rows(spark):
    """Counts come from all blocks, however the documents are laid out; equal identifiers are scored together."""
    rows = [(i % 90, f"the cat number {i % 7} sat on the mat {i % 11}" if i % 10 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit("a clashing name"))
    one = {r.doc_id: r for r in scored(docs.coalesce(1), order=3).collect()}
    many = {r.doc_id: r for r in scored(docs.repartition(7), order=3).collect()}
    assert one.keys() == many.keys() == set(range(90))
    for key, row in one.items():
        assert row.n_words == many[key].n_words == sum(len((t or "").split()) for i, t in rows if i == key)
        assert row.log_score == (pytest.approx(many[key].log_score) if row.n_words else None)


def test_only_repeated_ngrams_are_stored_a_share_at_a_time(spark, monkeypatch):
    stored = []

    def saved(df, name, **options):
        out = keep(df, name, **options)
        stored.append((name, out.count()))
        return out

    keep = backoff.saved
    monkeypatch.setattr(backoff, "saved", saved)
    texts = {i: " ".join(f"word{i}x{j}" for j in range(50)) for i in range(20)} | {20: "a b c d", 21: "x a b c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in scored(docs).collect()}
    assert found == pytest.approx(plain_scores(texts, 3))
    counts = [rows for name, rows in stored if name == "ngram-counts"]
    # 1005 different words, the pairs "a b" and "b c", and "a b c".
    assert sum(counts) == 1005 + 2 + 1 and max(counts) < 600
    assert spark.conf.get(backoff.CLEANUP) == "false"
