"""Evolved packing: documents come back whole, sequences have no gaps, and few are needed."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import genetic_packing
from roadlens.llm.genetic_packing import Island, densely_packed


def unpacked(rows, capacity):
    """The documents' ids from the sequences, and the number of these."""
    sequences, docs = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    out = {}
    for key, pieces in docs.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert all(len(ids) == capacity for _, _, ids in pieces[1:])
        out[key] = [i for _, _, ids in pieces for i in ids]
        assert [start for _, start, _ in pieces] == np.cumsum([0, *(len(ids) for _, _, ids in pieces[:-1])]).tolist()
    return out, len(sequences)


@pytest.mark.parametrize("island", [20_000, 150])
def test_round_trip(spark, monkeypatch, island):
    monkeypatch.setattr(genetic_packing, "ISLAND_PIECES", island)
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(["apple", "unfathomable", "naïve", "東京", "\n"], n)) for n in draw.integers(1, 60, 600)]
    texts += [None, "", "same", "same", "word " * 5000, "a" * 63]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as island", "2 as number")
    found, sequences = unpacked(densely_packed(docs, capacity=64).collect(), 64)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rests = [len(ids) % 64 for ids in found.values()]
    least = sum(len(ids) // 64 for ids in found.values()) + max(-(-sum(rests) // 64), sum(r > 32 for r in rests))
    assert sequences <= 1.03 * least + 1


def test_nothing_to_pack(spark):
    assert densely_packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_evolution_improves_on_best_fit():
    """Triplets that fill bins exactly: best fit in falling order needs more bins than evolution."""
    draw = np.random.default_rng(2)
    large = draw.integers(380, 480, 60)
    middle = draw.integers(250, (1000 - large) // 2)
    island = Island(np.concatenate([large, middle, 1000 - large - middle]), 1000, seed=1)
    island.found()
    before = island.people[0][0]
    for _ in range(20):
        island.evolve()
    assert island.people[0][0] < before
    assert island.fills(island.best()).max() <= 1000


def test_migrants_settle_among_other_pieces():
    home, abroad = (Island(np.array(sizes), 10, seed=0) for sizes in ([6, 4, 5, 5, 7], [4, 7, 6, 3, 2]))
    home.found()
    abroad.settle(*(x.tolist() for x in home.patterns()))
    bins = abroad.best()
    assert bins[0] == bins[2] and abroad.fills(bins).max() <= 10  # the pair of 6 and 4 came along
