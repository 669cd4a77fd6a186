"""Benchmark passages in documents: random-walk embeddings find candidates, exact edit distance decides.

A random walk reads a text word by word; at each step, the word it stands on and the step's
number decide whether it moves on (the CGK embedding).  Two texts that differ by few edits
soon fall back into step, so their walks agree at most steps: edit distance becomes Hamming
distance.  A few sampled steps of a walk make a key, and equal keys make a candidate.  Walks
start at every word of an item and of a document and are as long as the item allows.  Each
repeat draws other walks and steps, so that a passage escapes only if all of them miss it.
An exact edit distance around each candidate follows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm.common import Memo, arrow_schema, batches, kept, map_batches, saved, texts_of
from roadlens.sources.tables import load_table

SIMILARITY = 0.8
REPEATS = 6  # walks per length: one alone finds at least about three in four passages at the limit
SAMPLED = {1: 1, 2: 2, 4: 2, 8: 3, 16: 4, 32: 4}  # steps of a walk to the steps that make its key
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
BLOCK_CHARS = 20_000_000
BATCH_WORDS = 1 << 18
CHUNK_WORDS = 1 << 15  # walked at once, so that arrays stay in the processor's cache
BATCH_PAIRS = 1 << 20


def bare(word: str) -> str:
    """A word's letters and digits in lower case."""
    word = word.strip(".,;:!?\"'()")
    return word.lower() if word.isalnum() else "".join(filter(str.isalnum, word.lower()))


def words_of(text: str) -> list[str]:
    """A text's words between white space; in scripts without spaces, each character is one."""
    return text.split() if text.isascii() or not HAS_UNSPACED.search(text) else WORD.findall(text)


def edit_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance of ``item`` to any stretch of ``words``, with that stretch's start and end."""
    columns = np.arange(len(words) + 1)
    best, origin = np.zeros(len(words) + 1, np.int64), columns.copy()
    for i, word in enumerate(item.tolist(), 1):
        kept, dropped = best[:-1] + (words != word), best[1:] + 1
        now = np.concatenate([[i], np.minimum(kept, dropped)])
        source = np.concatenate([[0], np.where(kept <= dropped, origin[:-1], origin[1:])])
        # Extra words in the text: each costs one more than its left neighbour.
        low = np.minimum.accumulate(now - columns)
        at = np.maximum.accumulate(np.where(now - columns == low, columns, 0))
        best, origin = low + columns, source[at]
    end = int(best.argmin())
    return int(best[end]), int(origin[end]), end


def allowed_edits(size: int, similarity: float) -> int:
    """How many of ``size`` words may be edited; a product just below a whole number is that number."""
    return int((1 - similarity) * size + 1e-6)


class Walk:
    """One random walk and the steps sampled from it, for any place it may start at."""

    def __init__(self, words: int, steps: int, seed: int):
        draw = np.random.default_rng((steps, seed))
        self.moves = draw.integers(-2**31, 2**31, words + 1, dtype=np.int32)  # bit j: whether step j moves on
        # One from each stretch of the walk, or neighbouring steps would often stand on the same word.
        self.sampled = [int(draw.choice(part)) for part in np.array_split(np.arange(steps), SAMPLED[steps])]

    def keys(self, words: np.ndarray) -> np.ndarray:
        """The key of the walk from each word."""
        own = words.astype(np.uint32) * np.uint32(0x9E3779B1)
        return self._back(words, own, lambda keys: (keys ^ keys >> np.uint32(15)) * np.uint32(0x85EBCA6B) ^ own)

    def ends(self, words: np.ndarray) -> np.ndarray:
        """The place of the last sampled step of the walk from each word."""
        return self._back(words, np.arange(len(words), dtype=np.uint32), lambda places: places)

    def _back(self, words: np.ndarray, last: np.ndarray, sample: Callable) -> np.ndarray:
        """Values at the last sampled step, taken back to the walks' starts for all places at once."""
        moves, values = self.moves[words], np.append(last, np.uint32(0))
        here, following = values[:-1], values[1:]
        moved, change = np.empty_like(moves), np.empty_like(here)
        for step in range(self.sampled[-1] - 1, -1, -1):
            np.right_shift(np.left_shift(moves, 31 - step, out=moved), 31, out=moved)  # all bits set, or none
            np.bitwise_and(np.bitwise_xor(here, following, out=change), moved.view(np.uint32), out=change)
            np.bitwise_xor(here, change, out=here)
            if step in self.sampled:
                here[:] = sample(here)
        return here


class ItemIndex:
    """Items of one block of the benchmark, ready to be looked up from any document."""

    def __init__(self, items: list[tuple], similarity: float):
        first: dict[tuple[str, ...], object] = {}
        for key, text in sorted(items, key=lambda r: (r[0] is None, r[0])):
            words = tuple(filter(None, map(bare, words_of(text or ""))))
            if words:
                first.setdefault(words, key)
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in first for w in words}), 1)}
        self.numbers = Memo(lambda word: self.vocabulary.get(key, 0) if (key := bare(word)) else -1)
        self.keys = list(first.values())
        self.items = [np.array([self.vocabulary[w] for w in words]) for words in first]
        self.distinct = [frozenset(item.tolist()) for item in self.items]
        self.edits = np.array([allowed_edits(len(item), similarity) for item in self.items], np.int64)
        by_steps = defaultdict(list)
        for number, item in enumerate(self.items):
            by_steps[min(max(SAMPLED), 1 << len(item).bit_length() - 1)].append(number)
        self.tables = [self._table(numbers, Walk(len(self.vocabulary), steps, seed))
                       for steps, numbers in by_steps.items() for seed in range(REPEATS)]

    def _table(self, numbers: list[int], walk: Walk) -> tuple:
        """A walk's keys from each word of the items, with what they stand for; walks that leave an item don't count."""
        sizes = np.array([len(self.items[n]) for n in numbers])
        gap = np.zeros(max(SAMPLED), np.int64)
        laid = np.concatenate([part for n in numbers for part in (self.items[n], gap)])
        starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        item = np.repeat(np.arange(len(numbers)), sizes)
        at = np.arange(len(item)) + item * len(gap)
        inside = walk.ends(laid)[at] < (starts + sizes)[item]
        item, at = item[inside], at[inside]
        keys = walk.keys(laid)[at]
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint32(12)] = True
        return (walk, seen, *np.unique(keys[order], return_index=True, return_counts=True),
                np.array(numbers)[item][order], (at - starts[item])[order])

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, item and place of each pair of equal keys.

        A place is where in the document the item would start, in steps of one more than its edits.
        """
        for walk, seen, known, first, count, numbers, offsets in self.tables:
            keys = np.concatenate([walk.keys(words[at:at + CHUNK_WORDS + max(SAMPLED)])[:CHUNK_WORDS]
                                   for at in range(0, len(words), CHUNK_WORDS)] or [np.zeros(0, np.uint32)])
            hits = np.flatnonzero(seen[keys >> np.uint32(12)])
            entry = np.minimum(np.searchsorted(known, keys[hits]), len(known) - 1)
            equal = known[entry] == keys[hits]
            hits, entry = hits[equal], entry[equal]
            total = np.cumsum(count[entry])
            cuts = np.searchsorted(total, np.arange(BATCH_PAIRS, total[-1], BATCH_PAIRS)) if len(hits) else []
            for part, entries in zip(np.split(hits, cuts), np.split(entry, cuts)):
                own = count[entries]
                at = np.repeat(part, own)
                start = np.arange(len(at)) + np.repeat(first[entries] - np.cumsum(own) + own, own)
                document = np.searchsorted(bounds, at, side="right") - 1
                place = (at - bounds[document] - offsets[start]) // (self.edits[numbers[start]] + 1)
                yield from dict.fromkeys(zip(document.tolist(), numbers[start].tolist(), place.tolist()))

    def matches(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """For documents laid end to end: (document, item) to (distance, start, end) of the best stretch.

        ``bounds`` are the documents' starts in ``words`` and the total length.
        """
        tried, best = set(), {}
        for found in self.candidates(words, bounds):
            document, number, place = found
            known = best.get((document, number))
            if found in tried or known and known[0] == 0:
                continue
            tried.add(found)
            item, edits = self.items[number], int(self.edits[number])
            start = int(bounds[document]) + place * (edits + 1)
            low = max(int(bounds[document]), start - edits)
            high = min(int(bounds[document + 1]), start + len(item) + 2 * edits)
            # Each word of the item that is missing here costs an edit of its own.
            if len(self.distinct[number].difference(words[low:high].tolist())) > edits:
                continue
            distance, first, last = edit_span(item, words[low:high])
            if distance <= edits and (known is None or distance < known[0]):
                best[document, number] = distance, low + first, low + last
        return best


def item_index(items: list[tuple], similarity: float) -> ItemIndex:
    """This process's index of the items, kept until another is asked for."""
    return kept(("items", hash((tuple(items), similarity))), lambda: ItemIndex(items, similarity))


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, chars: int) -> Iterator[list[tuple]]:
    """The benchmark in blocks of about ``chars`` characters, each small enough for every task."""
    items = benchmark.select(F.col(id_col), F.col(text_col).cast("string"))
    total = benchmark.agg(F.sum(F.char_length(F.col(text_col).cast("string")))).first()[0] or 0
    count = -(-total // chars)
    for block in range(count):
        yield list(map(tuple, items.filter(F.pmod(F.xxhash64(text_col), F.lit(count)) == block).collect()))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark items that stand in a document with at most ``1 - similarity`` of their words edited.

    Returns a row per document and item: ``doc_id``, ``text_key`` (a hash of the text),
    ``item_id``, ``distance`` (in words) and ``start`` and ``end`` (code points).  Case and
    marks do not count.  Items of equal words count as the one with the smallest
    identifier.  Items under five words allow no edit at this similarity, and an item of one
    common word is in most documents.  In scripts without spaces, each character counts as a
    word.  Unedited passages are always found, edited ones with a chance of over 99 %.  Null and empty texts hold nothing.  A benchmark larger than
    ``block_chars`` characters is looked up a block at a time, with one pass over the
    documents for each.
    """
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, "
              f"item_id {benchmark.schema[item_id_col].dataType.simpleString()}, distance int, start long, end long")
    arrow = arrow_schema(schema)
    rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, item_id_col, item_text_col, block_chars):
        def mapped(parts: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            return batches(_found(parts, item_index(items, similarity)), arrow)
        found = found.unionByName(map_batches(rows, mapped, schema))
    return found


def _found(parts: Iterable[pa.RecordBatch], index: ItemIndex) -> Iterator[tuple]:
    def looked_up(held: list[tuple]) -> Iterator[tuple]:
        words = np.concatenate([h[3] for h in held])
        bounds = np.concatenate([[0], np.cumsum([len(h[3]) for h in held])])
        for (document, item), (distance, start, end) in sorted(index.matches(words, bounds).items()):
            key, text_key, text, _ = held[document]
            places = [m.span() for m in WORD.finditer(text) if bare(m[0])]
            first, last = start - int(bounds[document]), end - int(bounds[document])
            yield key, text_key, index.keys[item], distance, places[first][0], places[last - 1][1]

    held, count = [], 0
    for part in parts:
        for key, text_key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts_of(part.column(2))):
            words = words_of(text or "")
            own = np.fromiter(map(index.numbers.__getitem__, words), np.int64, len(words))
            held.append((key, text_key, text, own[own >= 0]))
            count += len(own)
            if count > BATCH_WORDS:
                yield from looked_up(held)
                held, count = [], 0
    if held:
        yield from looked_up(held)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; null and empty texts stay."""
    leaks = saved(leaked_passages(docs, benchmark, text_col=text_col), "leaked-passages").select(
        F.col("text_key").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs[text_col]) == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that stands in a document, exactly or with up to a fifth of its words edited."""
    return leaked_passages(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "distance", "start", "end")
