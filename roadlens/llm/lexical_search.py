"""The documents that match a text's words best, ranked without scoring most of them.

Documents are indexed in blocks: for each term the documents that hold it, with the points
it gives them, and the most it gives any.  Adding up those maxima bounds what a document
can reach, but bounds it loosely, since few documents hold all of an item's rare terms.
The index therefore also intersects the lists of pairs of terms and stores the most that a
document of the block gets from both together.  An item's terms are dealt into such pairs,
so its bound is a sum over pairs.  Blocks whose bound stays below the scores already found
are skipped; in others, only documents that hold a term of the strongest pairs are scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadlens.llm.common import arrow_schema, map_batches, saved, texts_of
from roadlens.sources.tables import load_table

TOP = 50
#: Documents in a block of the index, and items searched for at a time.
BLOCK_DOCS, ITEM_BLOCK = 4096, 2000
BATCH_CHARS = 4_000_000
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

POSTINGS = "doc_id long, n_terms long, terms array<int>, times array<int>"
BLOCKS = ("doc_ids array<long>, terms array<int>, starts array<int>, docs array<int>, points array<long>, "
          "most array<long>, pairs array<int>, most_together array<long>")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included, in UTF-8."""
    return text.encode().translate(_FOLDED).split() if text else []


class Items:
    """Searched texts as numbered terms, the terms dealt into pairs once their weights are known."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, asked = ids, [dict.fromkeys(terms_of(text)) for text in texts]
        self.numbers = {term: i for i, term in enumerate(dict.fromkeys(chain.from_iterable(asked)))}
        self.terms = [[self.numbers[t] for t in item] for item in asked]

    def weigh(self, weights: np.ndarray) -> None:
        """Pair each item's heaviest term with its next heaviest, and so on; a last single term pairs with itself."""
        self.weights, known, self.pairs = weights, {}, []
        for item in self.terms:
            order = sorted(item, key=lambda t: (-weights[t], t))
            dealt = zip(order[::2], order[1::2] + order[-1:] * (len(order) % 2))
            self.pairs.append(np.array([known.setdefault(pair, len(known)) for pair in dealt], np.int64))
        self.pair_terms = np.array(list(known), np.int64).reshape(-1, 2)


def postings(docs: DataFrame, numbers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of its terms, and those of the broadcast ``numbers`` that it holds, with their counts."""
    arrow = arrow_schema(POSTINGS)

    def counted(keys: list, words: list[list[bytes]], known: dict[bytes, int]) -> pa.RecordBatch:
        sizes = [len(w) for w in words]
        found = np.fromiter(map(known.get, chain.from_iterable(words), repeat(-1)), np.int64, sum(sizes))
        places = np.repeat(np.arange(len(keys)), sizes)[found >= 0] * len(known) + found[found >= 0]
        places, times = np.unique(places, return_counts=True)
        rows, terms = np.divmod(places, max(1, len(known)))
        ends = pa.array(np.searchsorted(rows, np.arange(len(keys) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (terms, times)]
        columns = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *lists]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, chars = [], [], 0
        for part in parts:
            for key, text in zip(part.column(0).to_pylist(), texts_of(part.column(1))):
                keys.append(key)
                words.append(terms_of(text))
                chars += len(text or "")
                if chars > BATCH_CHARS:
                    yield counted(keys, words, numbers.value)
                    keys, words, chars = [], [], 0
        if keys:
            yield counted(keys, words, numbers.value)

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), mapped, POSTINGS)


def _lists(part: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
    """The arrays of a list column, as views."""
    column = part.column(name)
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return (values[s:e] for s, e in zip(ends[:-1], ends[1:]))


def indexed(found: DataFrame, items, n_docs: int, n_terms: int) -> DataFrame:
    """Blocks of at most ``BLOCK_DOCS`` documents with inverted lists and the maxima of terms and of pairs.

    ``found`` has the documents' postings, ``items`` is a broadcast ``Items`` with weights,
    ``n_docs`` and ``n_terms`` count the documents with terms and all their terms.
    """
    arrow = arrow_schema(BLOCKS)

    def block(part: pa.RecordBatch) -> list[np.ndarray]:
        asked = items.value
        n = part.column("n_terms").to_numpy()
        length = 50 + 50 * n * n_docs // n_terms
        terms, times = (np.concatenate([*_lists(part, c), np.zeros(0, np.int32)]) for c in ("terms", "times"))
        docs = np.repeat(np.arange(len(n)), part.column("terms").value_lengths().to_numpy())
        points = asked.weights[terms] * (1_000_000_000 * times.astype(np.int64) // (1000 * times + 20 * length[docs]))
        order = np.argsort(terms, kind="stable")
        docs, points = docs[order], points[order]
        held, starts = np.unique(terms[order], return_index=True)
        starts = np.append(starts, len(docs))
        most = np.maximum.reduceat(points, starts[:-1]) if len(held) else points

        at = np.full(len(asked.weights), -1)
        at[held] = np.arange(len(held))
        first, second = at[asked.pair_terms].T
        both = np.flatnonzero((first >= 0) & (second >= 0) & (first != second))
        both = both[np.argsort(first[both], kind="stable")]
        together, dense, filled = np.zeros(len(both), np.int64), np.zeros(len(n), np.int64), -1
        for k, (x, y) in enumerate(zip(first[both], second[both])):
            if x != filled:
                dense[:] = 0
                dense[docs[starts[x]:starts[x + 1]]] = points[starts[x]:starts[x + 1]]
                filled = x
            other = dense[docs[starts[y]:starts[y + 1]]]
            together[k] = np.max(np.where(other > 0, other + points[starts[y]:starts[y + 1]], 0))
        keep = together > 0
        return [part.column("doc_id").to_numpy(), held, starts, docs, points, most, both[keep], together[keep]]

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, len(part), BLOCK_DOCS):
                columns = block(part.slice(start, BLOCK_DOCS))
                yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return map_batches(found.filter("doc_id is not null and size(terms) > 0"), mapped, BLOCKS)


class _Search:
    """The best documents of every item over the blocks seen so far."""

    def __init__(self, items: Items, top: int):
        self.items, self.top = items, top
        self.docs = [np.zeros(0, np.int64) for _ in items.ids]
        self.scores = [np.zeros(0, np.int64) for _ in items.ids]
        self.least = np.ones(len(items.ids), np.int64)  # a document needs this score to enter

    def add(self, doc_ids, terms, starts, docs, points, most, pairs, most_together) -> None:
        items = self.items
        alone = np.zeros(len(items.weights), np.int64)
        alone[terms] = most
        bounds = alone[items.pair_terms].max(axis=1)
        bounds[pairs] = np.maximum(bounds[pairs], most_together)
        at = np.full(len(items.weights), -1)
        at[terms] = np.arange(len(terms))
        for item, asked in enumerate(items.pairs):
            if bounds[asked].sum() >= self.least[item]:
                asked = asked[bounds[asked] > 0]
                asked = asked[np.argsort(-bounds[asked], kind="stable")]
                lists = [[slice(starts[t], starts[t + 1]) for t in {*at[items.pair_terms[pair]]} if t >= 0] for pair in asked]
                self._score(item, doc_ids, bounds[asked], lists, docs, points)

    def _score(self, item: int, doc_ids, bounds, lists, docs, points) -> None:
        """Score what can enter the item's best: ``lists`` are those of each pair's terms, strongest pair first."""
        least = self.least[item]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what a document can get from this pair on
        leading = int(np.searchsorted(-rest, -least, side="right"))  # with none of these pairs, no document enters
        total = np.zeros(len(doc_ids), np.int64)
        for part in chain.from_iterable(lists[:leading]):
            total[docs[part]] += points[part]
        found = np.flatnonzero(total)
        found = found[total[found] + rest[leading] >= least]
        scores = total[found]
        for k in range(leading, len(lists)):
            for part in lists[k]:
                holders = docs[part]
                place = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
                scores = scores + np.where(holders[place] == found, points[part][place], 0)
            keep = scores + rest[k + 1] >= least
            found, scores = found[keep], scores[keep]
        if len(found):
            all_docs = np.append(self.docs[item], doc_ids[found])
            all_scores = np.append(self.scores[item], scores)
            best = np.lexsort((all_docs, -all_scores))[:self.top]
            self.docs[item], self.scores[item] = all_docs[best], all_scores[best]
            if len(best) == self.top:
                self.least[item] = self.scores[item][-1]


def best_of_blocks(index: DataFrame, items, top: int = TOP) -> DataFrame:
    """Every item's ``top`` documents over all blocks: ``item`` (its position), ``rank``, ``doc_id``, ``score``."""
    schema = "item int, task int, doc_id long, score long"
    arrow = arrow_schema(schema)

    def mapped(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(items.value, top)
        for part in parts:
            for block in zip(*(_lists(part, name) for name in part.schema.names)):
                search.add(*block)
        sizes = [len(x) for x in search.docs]
        item = np.repeat(np.arange(len(sizes)), sizes)
        columns = item, item * 0, np.concatenate([*search.docs, []]), np.concatenate([*search.scores, []])
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)).cast(f.type) for c, f in zip(columns, arrow)],
                                         schema=arrow)

    found = map_batches(index, mapped, schema).withColumn("task", F.spark_partition_id() % 1000)
    order = F.desc("score"), F.col("doc_id")
    # With very many tasks, an item's candidates are thinned in groups before the last ranking.
    thinned = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", "task").orderBy(*order)))
    ranked = thinned.filter(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, item_id: str = "item_id",
                     item_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each item by the weights of the terms they share.

    Rare terms weigh more, repeats of a term in a document add less and less, and long
    documents get fewer points.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; equal scores rank by ``doc_id``.  Items are searched for in blocks of
    ``ITEM_BLOCK``, so the broadcast terms stay bounded.

    Null and empty texts have no terms: such items get no rows, and such documents count
    for nothing.  Rows of ``items`` that agree in both columns are one item; repeated
    documents rank each on their own; documents without an identifier are never returned.
    An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")).distinct()
    blocks = -(-wanted.count() // ITEM_BLOCK) or 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    results = []
    for block in range(blocks):
        held = wanted.filter(F.col("block") == block).orderBy("item_id", "text").toArrow()
        asked = Items(held["item_id"].to_pylist(), held["text"].to_pylist())
        found = saved(postings(docs, spark.sparkContext.broadcast(asked.numbers), id_col, text_col), "postings")
        n_docs, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = Counter(dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
        asked.weigh(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                              for t in range(len(asked.numbers))], np.int64))
        shared = spark.sparkContext.broadcast(asked)
        names = spark.createDataFrame(list(enumerate(asked.ids)),
                                      f"item int, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        best = best_of_blocks(indexed(found, shared, n_docs, max(1, n_terms)), shared, top)
        results.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item, best first."""
    return ranked_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
