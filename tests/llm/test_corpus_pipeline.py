"""The corpus pipeline on built rows: what each stage drops, and what stays whole."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string"
# Made-up words in two made-up languages.
ITEM = "which of the seven lantern makers of old harbour town first sold green glass to sailors"
WORDS = {"aa": ["thori", "benath", "wolden", "ereth", "mothing"], "bb": ["ñacós", "ljubo", "zweißt", "qüira", "żegna"]}


def build(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def text(draw, lang, n=60):
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "a", "en", "is"]) for _ in range(n))


def staged(spark, folder):
    """The identifiers that come out of each stage but the last, and the packed rows."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/stage{i}")
        docs = spark.read.parquet(f"{folder}/stage{i}")
        out.append(sorted(r.doc_id for r in docs.collect()))
    return out, docs


def test_stages(spark, tmp_path):
    draw = random.Random(1)
    rows = [(i, text(draw, lang), lang, "s", 1, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    copied, near = rows[4][1], rows[7][1] + " " + text(draw, "bb", 400)
    folder = build(spark, tmp_path, rows + [
        (200, None, None, None, None, None), (201, "", "aa", "s", 0, "x"), (202, "12 34 !!", None, "s", 8, "x"),
        (203, copied.replace(" ", "\n"), "aa", "s", 1, "x"), (204, near, "bb", "s", 1, "x"),
        (205, near + " ereth", "bb", "s", 1, "x"), (206, rows[8][1] + " " + ITEM + " " + rows[8][1], "aa", "s", 1, "x")])
    (known, exact, distinct, clean, _), packed = staged(spark, folder)
    assert set(range(120)) | {203, 204, 205, 206} == set(known)
    assert set(known) - set(exact) == {203}
    assert 205 not in distinct and {204, 206} <= set(distinct)
    assert set(distinct) - set(clean) == {206}
    assert {r.doc_id for r in packed.collect()} == set(clean)
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == sorted(r.doc_id for r in packed.collect())


def test_report_accounts_for_every_document(spark, tmp_path):
    draw = random.Random(2)
    rows = [(i, text(draw, lang), lang, "s" if i % 3 else None, 1, "x") for i, lang in enumerate(["aa", "bb"] * 30)]
    folder = build(spark, tmp_path, rows + [(100, rows[1][1], "bb", "s", 1, "x"), (101, "12 34", None, "gone", 1, "x")])
    found = {(r.source, r.step): (r.kept, r.dropped) for r in corpus_pipeline.report(spark, folder).collect()}
    assert len(found) == 3 * 4
    assert [found["gone", step] for step in (1, 2, 3, 4)] == [(0, 1), (0, 0), (0, 0), (0, 0)]
    assert [found["s", step] for step in (1, 2, 3, 4)] == [(41, 0), (40, 1), (40, 0), (40, 0)]
    assert [found[None, step] for step in (1, 4)] == [(20, 0), (20, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None)]])
def test_nothing_left(spark, tmp_path, rows):
    folder = build(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, folder).count() == 0
