"""Secrets in texts: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find assignments, access keys and long hexadecimal strings.  The random field
tags every token as the begin of a secret, inside one or outside, from the token's shape,
its neighbours and the file it stands in.  It learns from what the patterns found in a
bounded sample, once with the words that announce a secret and once without, so that a value
can also give itself away.  It adds the spans that look alike but fit no pattern.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.common import Memo, arrow_schema, batches, map_batches, texts_of
from roadlens.sources.tables import load_table

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"[\w+/-]+(?:\.[\w+/-]+)*|[^\s\w+/-]")
CUE = re.compile(r"pass|pwd|secret|token|key|cred|auth|sign", re.IGNORECASE)
SHAPES = 1024
AROUND = (-3, -2, -1, 0, 1, 2)
OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE_DOCUMENTS = 20_000
WINDOW = 12
WINDOWS_PER_DOCUMENT = 20  # of a document full of secrets, so many spread over it are learned from

Span = tuple[int, int, int]  # start, position in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns match, by start."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def shape(token: str) -> int:
    """What kind of token it is, hashed: character classes, length, and words that announce secrets."""
    if len(token) == 1 and not token.isalnum():
        kind = token
    elif token.isalpha():
        case = "a" if token.islower() else "A" if token.isupper() else "aA"
        kind = f"{case} {len(token).bit_length()} 0 {bool(CUE.search(token))}"
    else:
        classes = "".join(name for name, test in (
            ("a", str.islower), ("A", str.isupper), ("0", str.isdigit), ("-", lambda c: not c.isalnum())) if any(map(test, token)))
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        kind = f"{classes} {len(token).bit_length()} {min(turns, 4)} {bool(CUE.search(token))}"
    return zlib.crc32(kind.encode()) % (SHAPES - 1) + 1


def file_feature(shapes: np.ndarray, digits: np.ndarray) -> int:
    """How much of the file's tokens hold digits or are marks: prose, mixed or data."""
    share = digits[shapes].mean() if len(shapes) else 0.0
    return int(np.searchsorted([0.01, 0.1, 0.3], share))


@dataclass
class SecretTagger:
    """Scores of a label for the shapes around a token, for the file, and for label pairs."""

    around: np.ndarray  # (offsets, SHAPES, 3)
    file: np.ndarray  # (4, 3)
    pairs: np.ndarray  # (3, 3)

    def emissions(self, shapes: np.ndarray, file: int) -> np.ndarray:
        padded = np.concatenate([np.zeros(3, np.int64), shapes, np.zeros(3, np.int64)])
        out = np.tile(self.file[file], (len(shapes), 1))
        for table, offset in zip(self.around, AROUND):
            out += table[padded[3 + offset:3 + offset + len(shapes)]]
        return out

    def tags(self, scores: np.ndarray) -> dict[int, int]:
        """The best label sequence by Viterbi, as the positions that are not outside.

        Where "outside" leads by more than another label could win back through its pairs
        with any neighbours, it is the best label; the sequence falls apart there and only
        the stretches between need decoding.
        """
        lead = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        between = self.pairs[:, :, None] + self.pairs[None]  # before, label, after
        open_at = np.flatnonzero(lead <= (between - between[:, OUTSIDE:OUTSIDE + 1]).max())
        out: dict[int, int] = {}
        for run in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1) if len(open_at) else ():
            best, back = self.pairs[OUTSIDE] + scores[run[0]], []
            for at in run[1:]:
                steps = best[:, None] + self.pairs
                back.append(steps.argmax(axis=0))
                best = steps.max(axis=0) + scores[at]
            label = int((best + self.pairs[:, OUTSIDE]).argmax())
            for at, before in zip(run[::-1].tolist(), [*back[::-1], None]):
                if label:
                    out[at] = label
                label = int(before[label]) if before is not None else label
        return out


def fit(shapes: np.ndarray, labels: np.ndarray, files: np.ndarray, epochs: int = 20, rate: float = 0.5,
        decay: float = 1e-4, batch: int = 64, seed: int = 3) -> SecretTagger:
    """Stochastic gradient ascent on the likelihood of whole label sequences.

    ``shapes`` and ``labels`` are windows of equal length, three padding zeros at either
    end of ``shapes``; the gradient is observed minus expected counts, by forward-backward.
    """
    random = np.random.default_rng(seed)
    model = SecretTagger(np.zeros((len(AROUND), SHAPES, 3)), np.zeros((4, 3)), np.zeros((3, 3)))
    order, length = np.arange(len(labels)), labels.shape[1]
    for epoch in range(epochs):
        random.shuffle(order)
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            x, y, n = shapes[rows], labels[rows], len(rows)
            views = [x[:, 3 + o:3 + o + length] for o in AROUND]
            scores = model.file[files[rows]][:, None] + sum(t[v] for t, v in zip(model.around, views))
            ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + model.pairs, axis=1)
                behind[:, -t - 1] = np.logaddexp.reduce(model.pairs + (scores[:, -t] + behind[:, -t])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            wrong = np.eye(3)[y] - np.exp(ahead + behind - total)
            both = np.exp(ahead[:, :-1, :, None] + model.pairs + (scores + behind)[:, 1:, None] - total[..., None])
            seen = np.zeros((3, 3))
            np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
            for table, view in zip(model.around, views):
                table *= 1 - decay
                np.add.at(table, view, step * wrong / n)
            np.add.at(model.file, files[rows], step * wrong.sum(axis=1) / n / length)
            model.pairs += step * (seen - both.sum(axis=(0, 1))) / n / 4
    return model


class _Shapes:
    """Shape numbers of tokens, remembered, and which shapes count as data."""

    def __init__(self):
        self.digits = np.zeros(SHAPES)
        self.of = Memo(self._make)

    def _make(self, token: str) -> int:
        number = shape(token)
        self.digits[number] = not token.isalpha() and (any(map(str.isdigit, token)) or not token[0].isalnum() and token not in ".,")
        return number

    def numbers(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.of.__getitem__, tokens), np.int64, len(tokens))


def _labelled_windows(text: str, shapes: _Shapes) -> Iterator[tuple[int, bytes, bytes]]:
    """Windows around the secrets that patterns find, and in one text of five around an ordinary token."""
    tokens = list(TOKEN.finditer(text))
    if not tokens:
        return
    starts = np.array([t.start() for t in tokens])
    labels = np.zeros(len(tokens), np.int64)
    for start, kind, end in pattern_spans(text):
        start = ASSIGN.match(text, start).start(2) if kind == 0 else start
        first, last = np.searchsorted(starts, [start, end])
        labels[first:last] = INSIDE
        labels[first:first + 1] = BEGIN
    numbers = shapes.numbers([t[0] for t in tokens])
    file = file_feature(numbers, shapes.digits)
    padded = np.concatenate([np.zeros(WINDOW + 3, np.int64), numbers, np.zeros(WINDOW + 3, np.int64)])
    tags = np.concatenate([np.zeros(WINDOW, np.int64), labels, np.zeros(WINDOW, np.int64)])
    begins = np.flatnonzero(labels == BEGIN)
    begins = begins[::-(-len(begins) // WINDOWS_PER_DOCUMENT) or 1].tolist()
    draw = zlib.crc32(text.encode())
    outside = np.flatnonzero(labels == OUTSIDE)
    data = outside[shapes.digits[numbers[outside]] > 0]  # numbers, dates and marks: what secrets are mistaken for
    ordinary = [int(found[draw // 5 % len(found)]) for found in (outside, data) if len(found)] if draw % 5 == 0 else []
    for at in [*begins, *ordinary]:
        near = padded[at:at + 2 * WINDOW + 7].copy()
        label = tags[at:at + 2 * WINDOW + 1].astype(np.int8).tobytes()
        yield file, near.astype(np.int16).tobytes(), label
        if labels[at] == BEGIN:
            for i in range(max(0, at - 5), at):  # the same without the word that announces the secret
                near[i - at + WINDOW + 3] = shapes.of[CUE.sub("name", tokens[i][0])]
            yield file, near.astype(np.int16).tobytes(), label


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> SecretTagger | None:
    """A tagger fitted on about ``sample`` documents, drawn by a hash of the identifier; none without secrets."""
    share = min(1.0, sample / max(1, docs.count()))
    drawn = docs.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    schema = "file int, shapes binary, labels binary"
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        return batches((w for part in parts for text in texts_of(part.column(0))
                        for w in _labelled_windows(text or "", shapes)), arrow)

    rows = sorted(map(tuple, map_batches(drawn.select(F.col(text_col).cast("string")), mapped, schema).collect()))
    labels = np.array([np.frombuffer(r[2], np.int8) for r in rows], np.int64)
    if not labels.any():
        return None
    shapes = np.array([np.frombuffer(r[1], np.int16) for r in rows], np.int64)
    return fit(shapes, labels, np.array([r[0] for r in rows]))


def tagged_spans(text: str, tagger: SecretTagger, shapes: _Shapes) -> list[Span]:
    """Spans that the random field tags as secrets."""
    tokens = TOKEN.findall(text)
    if not tokens:
        return []
    numbers = shapes.numbers(tokens)
    tags = tagger.tags(tagger.emissions(numbers, file_feature(numbers, shapes.digits)))
    if not tags:
        return []
    places, spans = [m.span() for m in TOKEN.finditer(text)], []
    for at in sorted(tags):
        start, end = places[at]
        if tags[at] == INSIDE and spans and at - 1 in tags:
            spans[-1] = (spans[-1][0], 3, end)
        else:
            spans.append((start, 3, end))
    return spans


def found_secrets(docs: DataFrame, tagger: SecretTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its secrets: ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Positions are code points, the end exclusive; entries are in order of start, then kind.
    A tagged span that touches a pattern's span is left out.  Null texts have no secrets.
    """
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    arrow = arrow_schema(schema)

    def spans(text: str, shapes: _Shapes) -> list[dict]:
        found = pattern_spans(text)
        more = tagged_spans(text, tagger, shapes) if tagger else []
        found += [s for s in more if not any(s[0] < f[2] and f[0] < s[2] for f in found)]
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        return batches(((key, spans(text or "", shapes)) for part in parts
                        for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1)))), arrow)

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), mapped, schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found_secrets(docs, train(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
