"""Token alignment against a plain loop over byte offsets and the tokenizers' own output."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlens.llm.alignment import aligned, pair_counts, rated, tokenizer_pair
from roadlens.llm.common import saved

# Made-up texts: special tokens' names, odd spaces, bytes without a piece, the mark that stands for a space.
TEXTS = ["plain words here", "naïve café – 東京 ☃ 🎈", "a  b \n c\td  ", " lead", "<|endoftext|> <s> </s>", "", None,
         "x▁y", "word " * 3000, "\x00\x1c \x85", "don't we'll  ", "same", "same", "<0x41>A​", "a" * 4000]


def by_hand(texts):
    """Each text's groups and links, from whole texts and byte offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    side_b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    pair, out = tokenizer_pair(), []
    for text in texts:
        a = side_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = side_b.encode(text) if text else []
        spelt = b"".join(pair.b_bytes[i] for i in b)
        if not text or spelt != (" " + text).encode():
            out.append((0, 0, "", []))
            continue
        groups, links, x, y = [], [], 0, 0
        while x < len(a):
            ids_a, ids_b = [a[x]], [b[y]]
            end_a, end_b = len(pair.a_bytes[a[x]]), len(pair.b_bytes[b[y]])
            x, y = x + 1, y + 1
            while end_a != end_b:
                if end_a < end_b:
                    ids_a.append(a[x])
                    end_a, x = end_a + len(pair.a_bytes[a[x]]), x + 1
                else:
                    ids_b.append(b[y])
                    end_b, y = end_b + len(pair.b_bytes[b[y]]), y + 1
            groups.append(",".join(map(str, ids_a)) + "|" + ",".join(map(str, ids_b)))
            links.append((ids_a[-1], ids_b[-1]))
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def checked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    alignments = saved(aligned(docs.selectExpr("*", "1 as groups", "2 as links")), "alignments")
    rows = {r.doc_id: r for r in rated(alignments, pair_counts(alignments)).collect()}
    expected = by_hand(texts)
    counts = Counter(link for *_, links in expected for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(links)), texts[i]
        assert r.n_links == len(links)
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_odd_texts(spark):
    checked(spark, TEXTS)


def test_random_texts(spark):
    letters = ["a", "b", "the", " ", " ", "  ", "\n", "\t", "'s", "é", "東", "🎈", "　", "12", "=", "==", "\x1f", "<s>"]
    draw = random.Random(5)
    checked(spark, ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_align(spark, rows):
    alignments = aligned(spark.createDataFrame(rows, "doc_id long, text string"))
    result = rated(alignments, pair_counts(alignments)).collect()
    assert [(r.doc_id, r.n_a, r.n_links, r.count_sum) for r in result] == [(k, 0, 0, 0) for k, _ in rows]
