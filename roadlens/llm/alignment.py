"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers' tokens become tables of byte ranges.  An as-of merge finds, for each
token's start, the token of the other side that covers it; both directions together give
all overlaps.  Where the two tokens of an overlap end at the same byte, a group of tokens
ends: a run of tokens on one side that spells exactly a run on the other.  The two tokens
that end it are linked, and how often the corpus links a pair says how sure the pair is.

Linked tokens end together, so the bytes of one are the end of the other's.  The pairs
that can ever be linked are therefore bounded by the two vocabularies, whatever the size
of the corpus, and their counts may be sent to every task.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from roadlens.llm.common import Memo, arrow_schema, kept, map_batches, saved, texts_of
from roadlens.llm.tokens import BYTE_LETTERS, ODD_SPACES, SAFE_CUT, TOKENIZER_FILE, Encoder
from roadlens.sources.tables import load_table

PIECE_FILE = "piece_bpe_32k.model"
BATCH_CHARS = 2_000_000
UNLIKE = 0xFFFFFFFF  # stands where the pieces of a word don't spell the word


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B), with their tokens' bytes."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = Encoder(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.a.tokenizer.encode_special_tokens = True  # special tokens' strings are plain text here
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, ord(c) & 255) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        is_byte = [self.b.is_byte(i) for i in range(len(names))]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode()
                        for name, byte in zip(names, is_byte)]
        self.a_size = np.array([len(x) for x in self.a_bytes])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        # A piece for a single byte may spell the same as an ordinary piece: it counts as size 0 in pair numbers.
        self.b_code = np.where(is_byte, 0, self.b_size)
        self.width = int(self.b_size.max()) + 1
        self.words = Memo(self._encode)

    def _encode(self, word: str) -> tuple[bytes, bytes]:
        """Both sides' ids for a space and ``word``."""
        ids = self.b.encode(word)
        if b"".join(map(self.b_bytes.__getitem__, ids)) != b" " + word.encode():
            ids = [UNLIKE]
        return self.a._encode(" " + word), array("I", ids).tobytes()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Both sides' ids for a space and ``text``; no merge of either side crosses the cuts between words."""
        if "  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or any(
                c in text for c in ODD_SPACES):
            words = [part[1:] for part in SAFE_CUT.split(" " + text)]
        else:
            words = text.split(" ")
        a, b = zip(*map(self.words.__getitem__, words))
        return b"".join(a), b"".join(b)

    def pair_numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A number for each linked pair: the longer token and the size of the other, which is its end."""
        return np.where(self.a_size[a] >= self.b_size[b], a * self.width + self.b_code[b],
                        (len(self.a_bytes) + b) * self.width + self.a_size[a]).astype(np.int32)

    def pair_count(self) -> int:
        """One more than the largest pair number."""
        return (len(self.a_bytes) + len(self.b_bytes)) * self.width


def tokenizer_pair(folder: str | None = None) -> TokenizerPair:
    """This process's pair; without a folder, the files in the one that TOKENIZER_DIR names here."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE)
    return kept(("tokenizer pair", paths), lambda: TokenizerPair(*paths))


def linked(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of ``a`` and ``b`` that end together, in order.

    Both tables hold ``doc``, ``start`` and ``end`` of each token, ordered by start.
    """
    a, b = a.assign(i=np.arange(len(a))), b.assign(j=np.arange(len(b)))
    overlaps = [
        pd.merge_asof(a[["start", "doc", "i"]], b[["start", "doc", "j"]], on="start", by="doc"),
        pd.merge_asof(b[["start", "doc", "j"]], a[["start", "doc", "i"]], on="start", by="doc"),
    ]
    a_end, b_end = a["end"].to_numpy(), b["end"].to_numpy()
    partner = np.full(len(a), -1)
    for found in overlaps:
        i, j = found["i"].to_numpy(), found["j"].to_numpy()
        together = a_end[i] == b_end[j]
        partner[i[together]] = j[together]
    i = np.flatnonzero(partner >= 0)
    return i, partner[i]


def _token_table(ids: np.ndarray, size: np.ndarray, counts: list[int]) -> pd.DataFrame:
    """Byte ranges of the tokens of consecutive documents, which follow one another without a gap."""
    end = np.cumsum(size[ids])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(counts)), counts), "start": end - size[ids], "end": end})


class _Aligner:
    """Aligns batches of texts; holds the ids' decimal forms with each mark that can follow them."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.n = max(len(pair.a_bytes), len(pair.b_bytes))
        self.forms = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n)] + [""])

    def align(self, texts: list[str | None]) -> tuple[list, list, list, list, list]:
        """For each text its tokens on both sides, groups, the groups' text and the numbers of the linked pairs."""
        pair = self.pair
        encoded = [pair.encode(text) if text else (b"", b"") for text in texts]
        mark = array("I", [UNLIKE]).tobytes()
        encoded = [(b"", b"") if mark in b and UNLIKE in np.frombuffer(b, "u4") else (a, b) for a, b in encoded]
        n_a, n_b = [len(a) // 4 for a, _ in encoded], [len(b) // 4 for _, b in encoded]
        a = np.frombuffer(b"".join(x for x, _ in encoded), "u4").astype(np.int64)
        b = np.frombuffer(b"".join(x for _, x in encoded), "u4").astype(np.int64)
        del encoded
        i, j = linked(_token_table(a, pair.a_size, n_a), _token_table(b, pair.b_size, n_b))
        pairs = pair.pair_numbers(a[i], b[j])

        # A group's tokens of A come first, then those of B: each token moves back by what stands before it.
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[i], b_ends[j] = 1, 1
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, j + 1)[a_group]] = a + self.n * a_ends
        order[np.arange(len(b)) + (i + 1)[b_group]] = b + 2 * self.n * b_ends
        written = self.forms.take(pa.array(order))
        ends = np.frombuffer(written.buffers()[1], np.int32)[:len(order) + 1]
        text = written.buffers()[2].to_pybytes() if len(order) else b""

        tokens = np.append(0, np.cumsum(np.add(n_a, n_b)))
        links = np.searchsorted(i, np.append(0, np.cumsum(n_a)))
        bounds = list(zip(tokens[:-1].tolist(), tokens[1:].tolist()))
        groups = [text[ends[s]:ends[e] - 1].decode() if e > s else "" for s, e in bounds]  # without the last mark
        numbers = [pairs[s:e].tobytes() for s, e in zip(links[:-1].tolist(), links[1:].tolist())]
        return n_a, n_b, np.diff(links).tolist(), groups, numbers


def aligned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            tokenizers: str | None = None) -> DataFrame:
    """Each text's tokens under two tokenizers, grouped where both sides end together.

    Tokens are those of a space and the text, without special tokens.  Returns a row per
    row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (such as
    ``5,7|12;9|3,4``: ids of A, ids of B, group by group) and ``links`` (32-bit pair
    numbers of the tokens that end the groups, see ``TokenizerPair.pair_numbers``).

    Null and empty texts, and texts that one side can't spell, have no tokens.  Repeated
    rows are aligned each on their own, an empty table gives an empty one, and other
    columns are ignored.  A text is aligned whole, in memory of about 100 times its size.
    """
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
              "groups string, links binary")
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(tokenizer_pair(tokenizers))

        def batch(keys: list, texts: list) -> pa.RecordBatch:
            columns = [keys, *aligner.align(texts)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        keys, texts, chars = [], [], 0
        for part in parts:
            for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                keys.append(key)
                texts.append(text)
                chars += len(text or "")
                if chars >= BATCH_CHARS:
                    yield batch(keys, texts)
                    keys, texts, chars = [], [], 0
        if keys:
            yield batch(keys, texts)

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), mapped, schema)


def pair_counts(alignments: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How many links hold each pair of tokens: ``pair``, ``b`` (the id on side B), ``count``.

    Has no more rows than pairs of which one token ends the other.
    """
    schema = "pair int, b int, count long"
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(tokenizers)
        counts = np.zeros(pair.pair_count(), np.int64)
        for part in parts:
            numbers = np.frombuffer(b"".join(part.column(0).to_pylist()), np.int32)
            found, times = np.unique(numbers, return_counts=True)
            counts[found] += times
        found = np.flatnonzero(counts)
        b_of = _ends_in_b(pair)
        longer = found // pair.width
        b = np.where(longer < len(pair.a_bytes), b_of[np.minimum(found, len(b_of) - 1)], longer - len(pair.a_bytes))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in
                                          ((found, np.int32), (b, np.int32), (counts[found], np.int64))], schema=arrow)

    return (map_batches(alignments.select("links"), mapped, schema)
            .groupBy("pair", "b").agg(F.sum("count").alias("count")))


def _ends_in_b(pair: TokenizerPair) -> np.ndarray:
    """For each token of A and each size, the token of B that is its end of that size, or -1."""
    plain = {x: i for i, x in enumerate(pair.b_bytes) if pair.b_code[i]}
    single = {x: i for i, x in enumerate(pair.b_bytes) if not pair.b_code[i]}
    out = np.full(len(pair.a_bytes) * pair.width, -1)
    for i, token in enumerate(pair.a_bytes):
        out[i * pair.width] = single.get(token[-1:], -1)
        for size in range(1, min(len(token), pair.width - 1) + 1):
            out[i * pair.width + size] = plain.get(token[-size:], -1)
    return out


def rated(alignments: DataFrame, counts: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``alignments`` with ``n_links``, ``n_best`` and ``count_sum`` instead of ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its token on side
    B, ties included; ``count_sum`` adds the counts of all links' pairs.
    """
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    table = (counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
             .toArrow())  # bounded by the vocabularies
    shared = alignments.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["count"].to_numpy(), table["best"].to_numpy()))
    others = alignments.drop("links")
    schema = T.StructType(others.schema.fields + [T.StructField(name, T.LongType())
                                                  for name in ("n_links", "n_best", "count_sum")])
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, times, is_best = shared.value
        size = tokenizer_pair(tokenizers).pair_count()
        count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        count[numbers], best[numbers] = times, is_best
        for part in parts:
            links = part.column(part.num_columns - 1).to_pylist()
            ends = np.append(0, np.cumsum([len(x) // 4 for x in links], dtype=np.int64))
            pairs = np.frombuffer(b"".join(links), np.int32)
            sums = [np.diff(np.append(0, np.cumsum(values[pairs]))[ends]) for values in (best, count)]
            columns = [*part.columns[:-1], pa.array(np.diff(ends)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return map_batches(alignments.select(*[c for c in alignments.columns if c != "links"], "links"), mapped, schema)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document, with the links' corpus-wide support."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    alignments = saved(aligned(load_table(spark, data_dir, "documents")).withColumn("groups_sha256", digest)
                       .drop("groups"), "token-alignments")
    return rated(alignments, pair_counts(alignments)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        "groups_sha256")
