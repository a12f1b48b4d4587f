"""Ranked lexical search: the best documents for each of a stated set of queries.

A document scores the weights of the query's terms that it holds, times their impact:
the saturated frequency of the term in the document, relative to the document's
length.  All figures are whole numbers, so results do not depend on the order of sums.

Each task indexes the documents that it reads, in segments.  The posting list of a term
is cut into blocks of similar documents.  A block's summary is the highest impact
of each term among its documents, so summary times weights is the most that any of
them can score.  A block is skipped only if that is below the lowest score that can
still rank, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.llm import texts
from tripworks.session import ensure_checkpoint_dir

#: How strongly a document's length counts, in percent, and how soon a term's
#: frequency saturates.
LENGTH_PERCENT = 50
SATURATION = 20
#: Queries that are searched for together, and their distinct terms.
BLOCK_QUERIES, BLOCK_TERMS = 256, 8192
#: One in so many documents is searched first, to learn which scores cannot rank.
SCOUTED = 16

#: Impacts in a segment's matrix of documents and query terms (four bytes each).
_SEGMENT_CELLS = 1 << 23
#: Posting lists of this length are cut into blocks of about this many documents.
_BLOCK_DOCUMENTS = 32
_NO_ID = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of queries: the hash of each distinct term, and the terms of each query."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]


def _terms(block: texts.Block) -> tuple[texts.Words, np.ndarray]:
    """The terms of a block's texts: runs of letters and digits, A-Z in lower case."""
    data = texts.lower(block.data)
    found = texts.words(data, block.offsets, texts.IS_PUNCTUATION)
    return found, texts.word_hashes(data, found)


def query_blocks(queries: DataFrame, item_id: str, text: str) -> Iterator[Queries]:
    """Read the queries block by block.  Rows with the same id are one query."""

    def block(found: list[tuple[object, np.ndarray]]) -> Queries:
        hashes = np.unique(np.concatenate([terms for _, terms in found]))
        return Queries([item for item, _ in found], hashes, [np.searchsorted(hashes, terms) for _, terms in found])

    held, size = [], 0
    rows = queries.select(F.col(item_id).alias("id"), texts.utf8(text).alias("text")).orderBy("id").toLocalIterator()
    for item, same in groupby(rows, key=lambda row: row["id"]):
        column = pa.array([bytes(row["text"]) for row in same], pa.large_binary())
        terms = np.unique(np.concatenate([_terms(b)[1] for b in texts.blocks(column)]))
        if held and (len(held) == BLOCK_QUERIES or size + len(terms) > BLOCK_TERMS):
            yield block(held)
            held, size = [], 0
        held.append((item, terms))
        size += len(terms)
    if held:
        yield block(held)


class Statistics(NamedTuple):
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def measure(documents: DataFrame, queries: Queries, text: str) -> Statistics:
    """Count over all documents what the scores of a block of queries depend on."""
    shipped = documents.sparkSession.sparkContext.broadcast(queries.hashes)
    size = len(queries.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = texts.HashTable(shipped.value), np.zeros(size + 2, np.int64)
        for batch in batches:
            for block in texts.blocks(batch.column(0)):
                found, hashes = _terms(block)
                rows, terms, _ = _frequencies(table, found, hashes)
                totals[:size] += np.bincount(terms, minlength=size)
                totals[size] += np.count_nonzero(np.diff(found.offsets))
                totals[size + 1] += len(hashes)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    counts = documents.select(texts.utf8(text)).mapInArrow(count, "term bigint, n bigint")
    totals = np.zeros(size + 2, np.int64)
    for row in counts.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row["term"]] = row["n"]
    shipped.destroy()
    *held_by, rows, terms = totals.tolist()
    weights = [floor(1000 * log((2 * rows + 2) / (2 * n + 1))) for n in held_by]
    return Statistics(rows, terms, np.array(weights, np.int64))


def _frequencies(table: texts.HashTable, found: texts.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which query term how often."""
    at, terms = table.held(hashes)
    rows = np.searchsorted(found.offsets, at, side="right") - 1
    pairs, times = np.unique(rows << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times


class _Plan(NamedTuple):
    """For one term: the queries with it, all terms of these, and their weights."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Searcher:
    """Keeps the best documents of each query while segments pass by."""

    def __init__(self, queries: Queries, statistics: Statistics, least: np.ndarray, top: int) -> None:
        self.queries, self.statistics, self.top = queries, statistics, top
        self.least = np.maximum(least, 1)
        self.table = texts.HashTable(queries.hashes)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        users: list[list[int]] = [[] for _ in queries.hashes]
        for query, terms in enumerate(queries.terms):
            for term in terms:
                users[term].append(query)
        self.plans = [self._plan(found) for found in users]
        self.segment_rows = max(_SEGMENT_CELLS // max(len(queries.hashes), 1), 2 * _BLOCK_DOCUMENTS)
        self._clear()

    def _plan(self, users: list[int]) -> _Plan:
        terms = np.unique(np.concatenate([self.queries.terms[q] for q in users]))
        weights = np.zeros((len(terms), len(users)))
        for column, query in enumerate(users):
            own = self.queries.terms[query]
            weights[np.searchsorted(terms, own), column] = self.statistics.weights[own]
        return _Plan(np.array(users), terms, weights)

    def _clear(self) -> None:
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.ids: list[np.ndarray] = []
        self.rows = 0

    def add(self, block: texts.Block, ids: np.ndarray) -> None:
        """Take in a block of documents; search whenever a segment is full."""
        found, hashes = _terms(block)
        rows, terms, times = _frequencies(self.table, found, hashes)
        own = np.diff(found.offsets)[rows]
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * own * self.statistics.documents // max(self.statistics.terms, 1)
        impacts = 1_000_000_000 * times // (1000 * times + SATURATION * length)
        for first in range(0, len(ids), self.segment_rows):
            part = slice(*np.searchsorted(rows, [first, first + self.segment_rows]))
            some = ids[first : first + self.segment_rows]
            if self.rows + len(some) > self.segment_rows:
                self.search()
            self.waiting.append((rows[part] - first + self.rows, terms[part], impacts[part]))
            self.ids.append(some)
            self.rows += len(some)

    def search(self) -> None:
        """Index the waiting documents as one segment, and search it."""
        if not self.waiting:
            return
        rows, terms, impacts = (np.concatenate(column) for column in zip(*self.waiting, strict=True))
        ids = np.concatenate(self.ids)
        matrix = np.zeros((len(ids), len(self.plans)), np.int32)
        matrix[rows, terms] = impacts
        scores = np.zeros((len(self.best), len(ids)), np.int64)
        by_term = np.argsort(terms, kind="stable")
        lists = np.split(rows[by_term], np.searchsorted(terms[by_term], np.arange(1, len(self.plans))))
        needed = self._needed(matrix.max(axis=0, initial=0))
        for term, postings in enumerate(lists):
            plan = self.plans[term]
            asked = needed[plan.queries, term]
            if len(postings) and asked.any():
                self._open_blocks(matrix[np.ix_(postings, plan.terms)], postings, plan, asked, scores)
        for query, found in enumerate(scores):
            held = np.flatnonzero(found >= self.least[query])
            if len(held):
                self._keep(query, found[held], ids[held])
        self._clear()

    def _needed(self, highest: np.ndarray) -> np.ndarray:
        """Which posting lists each query must look at.

        A document in none of them holds only terms whose highest impacts in the
        segment add up to less than the lowest score that can rank.
        """
        needed = np.zeros((len(self.best), len(self.plans)), bool)
        for query, terms in enumerate(self.queries.terms):
            most = self.statistics.weights[terms] * highest[terms]
            order = np.argsort(most)
            needed[query, terms[order[np.cumsum(most[order]) >= self.least[query]]]] = True
        return needed

    def _open_blocks(self, impacts: np.ndarray, postings: np.ndarray, plan: _Plan, asked: np.ndarray, scores: np.ndarray) -> None:
        """Score the documents of the blocks that a query cannot skip."""
        starts = np.zeros(1, np.int64)
        if len(postings) > _BLOCK_DOCUMENTS:
            near = impacts.astype(np.float32)
            nearest = np.argmax(near @ near[:: _BLOCK_DOCUMENTS].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            impacts, postings, nearest = impacts[order], postings[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
        summary = np.maximum.reduceat(impacts, starts, axis=0)
        is_open = (summary @ plan.weights >= self.least[plan.queries]) & asked
        if not is_open.any():
            return
        sizes = np.diff(np.append(starts, len(postings)))
        inside = np.repeat(is_open, sizes, axis=0)
        some = np.flatnonzero(inside.any(axis=1))
        found = (impacts[some] @ plan.weights).astype(np.int64)
        for column, query in enumerate(plan.queries):
            mine = inside[some, column]
            scores[query, postings[some[mine]]] = found[mine, column]

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(pair) for pair in zip(self.best[query], (scores, ids), strict=True))
        order = np.lexsort((ids, -scores))[: self.top]
        self.best[query] = scores[order], ids[order]
        if len(order) == self.top:
            self.least[query] = max(self.least[query], scores[order[-1]])


def _search(documents: DataFrame, queries: Queries, statistics: Statistics, least: np.ndarray, top: int, doc_id: str, text: str) -> DataFrame:
    """The best documents of each query by its number: ``query``, ``doc_id``, ``score``, ``rank``."""
    shipped = documents.sparkSession.sparkContext.broadcast((queries, statistics, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shipped.value, top)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for block in texts.blocks(batch.column(1)):
                searcher.add(block, ids[block.first_row : block.first_row + len(block.offsets) - 1])
        searcher.search()
        for query, (scores, ids) in enumerate(searcher.best):
            found = pa.array(ids, mask=ids == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), found, pa.array(scores)], ["query", "doc_id", "score"])

    rows = documents.select(F.col(doc_id).cast("bigint"), texts.utf8(text)).mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _names(spark: SparkSession, queries: Queries, kind: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind)])
    return F.broadcast(spark.createDataFrame(list(enumerate(queries.ids)), schema))


def best_documents(
    documents: DataFrame, queries: DataFrame, top: int, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``top`` documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only documents with a score above 0 rank; equal scores go by rising id, null ids
    last.  Queries with the same id, or without one, are one query.  Queries without
    a term, and those that no document matches, have no rows.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    scouted = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % SCOUTED == 0
    kind = queries.schema[item_id].dataType
    result = spark.createDataFrame([], T.StructType([T.StructField("item_id", kind)])).selectExpr(
        "item_id", "cast(null as int) as rank", "cast(null as bigint) as doc_id", "cast(null as bigint) as score"
    )
    for block in query_blocks(queries, item_id, text):
        statistics = measure(documents, block, text)
        least = np.zeros(len(block.ids), np.int64)
        for row in _search(documents.where(scouted), block, statistics, least, top, doc_id, text).where(F.col("rank") == top).collect():
            least[row["query"]] = row["score"]
        found = _search(documents, block, statistics, least, top, doc_id, text).join(_names(spark, block, kind), "query")
        result = result.unionByName(found.select("item_id", "rank", "doc_id", "score").checkpoint())
    return result
