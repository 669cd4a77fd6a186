"""Language identification: averaged hashed subword embeddings and a linear softmax.

A document is the mean embedding of its words' hashed letter n-grams; a linear layer turns
it into one score per language.  Training is plain stochastic gradient descent in numpy on
a bounded sample of labelled documents.  A temperature fitted on documents held back from
training makes the scores probabilities, and texts below a confidence are rejected.

Those probabilities only compare the known languages, so a text in another one can look
certain.  A text must therefore also fit: its n-grams must be clearly commoner in the language
found than by chance, by a limit from the held-back documents.  This works for one language too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from roadlens.llm.common import Memo, arrow_schema, batches, kept, map_batches, texts_of
from roadlens.sources.tables import load_table

BUCKETS = 1 << 14
DIMENSIONS = 16
SAMPLE_DOCUMENTS = 2000
MIN_CONFIDENCE = 0.35
FIT_SPREAD = 4.0  # two standard deviations of a single n-gram's fit: a few n-grams prove little
UNKNOWN = "und"


def subwords(word: str) -> list[int]:
    """Buckets of the 3-grams and the whole of a word's letters; none if it has no letter."""
    letters = word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))
    if not letters:
        return []
    marked = f"<{letters}>"
    return [_GRAMS[marked[i:i + 3]] for i in range(len(marked) - 2)] + [zlib.crc32(marked.encode()) % BUCKETS]


_GRAMS = Memo(lambda gram: zlib.crc32(gram.encode()) % BUCKETS, limit=100_000)


class _WordTable(dict):
    """Numbers words on sight and keeps each one's summed subword scores and count of subwords."""

    def __init__(self, scores: np.ndarray, limit: int = 250_000):
        super().__init__()
        self.scores = np.column_stack([scores, np.ones(len(scores))])
        self.limit, self.rows = limit, np.zeros((1024, self.scores.shape[1]), np.float32)

    def _learn(self, words: list[str]) -> None:
        buckets = [subwords(word) for word in words]
        sizes = np.fromiter(map(len, buckets), np.int64, len(words))
        each = self.scores[np.fromiter(chain.from_iterable(buckets), np.int64, sizes.sum())]
        first = len(self)
        self.update(zip(words, range(first, first + len(words))))
        while len(self) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        filled = np.flatnonzero(sizes)
        self.rows[first:first + len(words)] = 0
        if len(filled):
            starts = (np.cumsum(sizes) - sizes)[filled]
            self.rows[first + filled] = np.add.reduceat(each, starts, axis=0)

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        if new := [word for word in set(words) if word not in self]:
            self._learn(sorted(new))
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[ids].sum(axis=0, dtype=np.float64)


@dataclass
class LanguageModel:
    """``scores`` holds each subword bucket's share in every language's score.

    ``common`` holds the logarithm of how much commoner than chance each bucket is in every
    language; a text's mean of it is its fit.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    common: np.ndarray
    temperature: float = 1.0
    min_confidence: float = MIN_CONFIDENCE
    min_fit: float = 0.0

    def word_table(self) -> _WordTable:
        """This process's table of word scores, kept for as long as it works with the same model."""
        key = zlib.crc32(self.common.tobytes(), zlib.crc32(self.scores.tobytes()))
        return kept(("words", key), lambda: _WordTable(np.column_stack([self.scores, self.common])))

    def predict(self, text: str | None, table: _WordTable) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is rejected.

        Without letters or languages, these are ``und``, 0 and true.
        """
        *sums, count = table.total((text or "").split())
        if not count or not self.languages:
            return UNKNOWN, 0.0, True
        scores, fits = np.array(sums).reshape(2, -1) / count
        chances = softmax((scores + self.bias) / self.temperature)
        best = int(chances.argmax())
        rejected = chances[best] < self.min_confidence or fits[best] + FIT_SPREAD / count ** 0.5 < self.min_fit
        return self.languages[best], float(chances[best]), bool(rejected)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _features(parts: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    known = Memo(subwords)

    def rows() -> Iterator[tuple]:
        for part in parts:
            for lang, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                buckets = list(chain.from_iterable(map(known.__getitem__, (text or "").split())))
                if buckets:
                    found, counts = np.unique(np.array(buckets, np.uint16), return_counts=True)
                    share = (counts / counts.sum()).astype(np.float16)
                    yield lang, found.tobytes(), share.tobytes()
    return batches(rows(), schema)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE_DOCUMENTS, epochs: int = 8, seed: int = 7) -> LanguageModel:
    """A model of the languages in ``lang_col``, fitted on about ``sample`` documents, evenly by language.

    The documents are drawn by a hash of the identifier.  Rows without a language or
    without letters are left out; with none left, the model knows no language.
    """
    labelled = labelled.filter(F.col(lang_col).isNotNull())
    totals = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros((BUCKETS, 0)))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / totals[lang])])
    drawn = labelled.filter(draw < share[F.col(lang_col)]).select(lang_col, F.col(text_col).cast("string"))
    schema = "lang string, buckets binary, shares binary"
    arrow = arrow_schema(schema)
    rows = map_batches(drawn, lambda parts: _features(parts, arrow), schema).collect()
    rows = sorted(rows, key=lambda r: (zlib.crc32(bytes(r[1])), r[0]))  # the same order on any cluster
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros((BUCKETS, 0)))
    sparse = [(np.frombuffer(r[1], np.uint16), np.frombuffer(r[2], np.float16)) for r in rows]
    return fit(sparse, np.array([languages.index(r[0]) for r in rows]), languages, epochs, seed)


def _dense(sparse: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    out = np.zeros((len(sparse), BUCKETS), np.float32)
    for row, (buckets, shares) in zip(out, sparse):
        row[buckets] = shares
    return out


def fit(sparse: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str],
        epochs: int, seed: int, rate: float = 4.0, batch: int = 32) -> LanguageModel:
    """Stochastic gradient descent on four documents of five; the fifth sets the temperature and limits."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    held_back = np.arange(len(labels)) % 5 == 4
    used = np.flatnonzero(~held_back)
    for epoch in range(epochs):
        random.shuffle(used)
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(used), batch):
            rows = used[start:start + batch]
            shares = _dense([sparse[i] for i in rows])
            means = shares @ embeddings
            wrong = softmax(means @ weights + bias)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ weights.T
            weights -= step * means.T @ wrong
            bias -= step * 0.1 * wrong.sum(axis=0)
            embeddings -= 10 * step * shares.T @ back
    shares = np.zeros((BUCKETS, len(languages)))
    for i in used:
        shares[sparse[i][0], labels[i]] += sparse[i][1]
    shares /= np.maximum(shares.sum(axis=0), 1)
    common = np.log(0.9 * BUCKETS * shares + 0.1)
    model = LanguageModel(languages, embeddings @ weights, bias.astype(np.float64), common)
    return calibrated(model, [sparse[i] for i in np.flatnonzero(held_back)], labels[held_back])


def calibrated(model: LanguageModel, sparse: list, labels: np.ndarray) -> LanguageModel:
    """Fit the temperature by likelihood; set the limits so that no right answer would be rejected.

    The least fit is at most a third of the usual one, so that short texts and texts in two
    known languages stay.
    """
    if not len(labels):
        return model
    logits = np.array([s.astype(np.float64) @ model.scores[b] for b, s in sparse]) + model.bias
    rows = np.arange(len(labels))
    losses = {t: -np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in np.geomspace(0.2, 5, 40)}
    model.temperature = float(min(losses, key=losses.get))
    chances = softmax(logits / model.temperature)
    right = chances.argmax(axis=1) == labels
    if right.any():
        model.min_confidence = min(model.min_confidence, float(chances.max(axis=1)[right].min()))
        fits = np.array([s.astype(np.float64) @ model.common[b, k] for (b, s), k in zip(sparse, labels)])[right]
        model.min_fit = float(min(fits.min(), np.median(fits) / 3))
    return model


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``row`` with ``lang_pred``, ``score`` and ``rejected``; whole texts are read.

    Null texts and texts without letters are ``und``, with score 0, and rejected.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.word_table()
        for part in parts:
            found = [model.predict(text, table) for text in texts_of(part.column(1))]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())], schema=arrow)

    return map_batches(rows, mapped, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents a model never learns from: a third, by a checksum of the identifier."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on those not held out."""
    docs = load_table(spark, data_dir, "documents")
    model = train(docs.filter(~held_out()))
    found = identified(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", "rejected").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def in_known_language(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language the model, fitted on their own labels, rejects."""
    found = identified(docs, train(docs.filter(~held_out())))
    return found.filter("not rejected").select("row.*")
