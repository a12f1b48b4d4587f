"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts, up to five bytes long, with the counts of
the byte that followed.  A byte is predicted from its longest known context.  If
it never followed that context, the model pays for an escape and tries the next
shorter one, where the bytes that the longer context knows are excluded.  The
logarithms add up to the probability of the whole text, end included.

The model reads a text as its lower-cased words with single spaces between them.
Beside the score stands a baseline from single-word frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm import texts
from tripworks.session import ensure_checkpoint_dir

CONTEXT_BYTES = 5
#: Stands before and after each text.  It never occurs in UTF-8.
EDGE = 0xFF
#: The most frequent byte runs are broadcast with their scores, this many at most.
#: All others stay in a table and are joined.
MAX_SHIPPED_RUNS = 1 << 20
#: Words are broadcast if they make up this share of the corpus, so at most 2^20
#: words, however large it is; the others are joined too.
MIN_WORD_SHARE = 2.0**-20

#: Contexts shorter than this are known to every task that scores runs.  The others
#: are dealt out by their last bytes, this many, so a task has all runs of each.
_SHARED_BYTES = 3
#: Runs that one such task gets, on average.
_TASK_RUNS = 1 << 18
_WORD, _GRAM = 0, 1
_END_OF_TEXT = 0
#: Texts that are counted at once; sorting their byte runs takes about 50 times as much.
_BLOCK_BYTES = 2 << 20


def _normal(data: np.ndarray, offsets: np.ndarray, found: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text joined by single spaces, and the new offsets."""
    keep = np.zeros(len(data) + 1, np.int8)
    keep[found.starts] += 1
    keep[found.ends] -= 1
    keep = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    inner = np.ones(len(found.starts), bool)
    inner[found.offsets[:-1][np.diff(found.offsets) > 0]] = False
    gaps = found.starts[inner] - 1
    keep[gaps] = True
    data = data.copy()
    data[gaps] = 32
    total = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], total[offsets]


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with its context, for each text and its end.

    Returns the runs, the texts' offsets in them, and the runs to leave out.
    """
    count = len(offsets) - 1
    shifts = np.repeat(np.arange(1, count + 1) * CONTEXT_BYTES, np.diff(offsets))
    framed = np.full(len(data) + (count + 1) * CONTEXT_BYTES, EDGE, np.uint8)
    framed[np.arange(len(data)) + shifts] = data
    ends = offsets + np.arange(count + 1) * CONTEXT_BYTES
    runs = texts.grams(framed, CONTEXT_BYTES + 1)[: ends[-1]]
    outside = (ends[1:, None] - np.arange(1, CONTEXT_BYTES)).ravel()
    return runs, ends, outside


def _prepare(block: texts.Block) -> tuple[texts.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lowered = texts.lower(block.data)
    found = texts.words(lowered, block.offsets)
    hashes = texts.word_hashes(lowered, found)
    return found, hashes, *_runs(*_normal(lowered, block.offsets, found))


def count_corpus(documents: DataFrame, text: str) -> DataFrame:
    """Counts of words and of byte runs over all texts: ``kind``, ``key``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts.blocks(batch.column(0), _BLOCK_BYTES):
                _, hashes, runs, _, outside = _prepare(block)
                inside = np.ones(len(runs), bool)
                inside[outside] = False
                for kind, values in ((_WORD, hashes), (_GRAM, runs[inside])):
                    keys, counts = np.unique(values, return_counts=True)
                    keys = keys.view(np.int64)
                    if kind == _WORD:
                        keys = np.append(keys, _END_OF_TEXT)
                        counts = np.append(counts, len(block.offsets) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)],
                        ["kind", "key", "n"],
                    )

    parts = documents.select(texts.utf8(text)).mapInArrow(count, "kind int, key bigint, n bigint")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


class Order(NamedTuple):
    """What is known about contexts of one length.

    ``runs`` are contexts with the byte that followed.  For the contexts, ``base``
    and ``escape`` hold when a text starts here; ``lower_base`` and
    ``lower_escape`` hold one length down, after an escape from here.
    """

    runs: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    contexts: np.ndarray
    base: np.ndarray
    escape: np.ndarray
    lower_base: np.ndarray
    lower_escape: np.ndarray


def build(counts: list[tuple[np.ndarray, np.ndarray]]) -> list[Order]:
    """Turn (run, count) arrays, shortest context first, into the trie's levels."""
    orders: list[Order] = []
    for length, (runs, n) in enumerate(counts):
        sorting = np.argsort(runs)
        runs, n = runs[sorting], n[sorting].astype(np.float64)
        contexts, place = np.unique(runs & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        total = np.bincount(place, weights=n, minlength=len(contexts))
        kinds = np.bincount(place, minlength=len(contexts)).astype(np.float64)
        if length:
            shorter = orders[-1]
            same = np.searchsorted(shorter.runs, runs >> np.uint64(8))
            known = np.bincount(place, weights=shorter.counts[same], minlength=len(contexts))
            up = np.zeros(len(contexts), np.int64)
            up[place] = shorter.place[same]
            left = np.bincount(shorter.place, weights=shorter.counts)[up] - known
            left_kinds = np.bincount(shorter.place)[up] - kinds
        else:
            left, left_kinds = np.zeros(len(contexts)), 256 - kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            lower_base = np.log10(left + left_kinds)
            lower_escape = np.where(left_kinds > 0, np.log10(left_kinds) - lower_base, 0.0)
        base = np.log10(total + kinds)
        orders.append(Order(runs, n, place, contexts, base, np.log10(kinds) - base, lower_base, lower_escape))
    return orders


class Scorer:
    """Looks up the trie for whole arrays of bytes at a time."""

    def __init__(self, orders: list[Order]) -> None:
        self.orders = orders
        self.runs = [texts.HashTable(o.runs) for o in orders]
        self.contexts = [texts.HashTable(o.contexts) for o in orders]
        with np.errstate(divide="ignore"):
            self.logs = [np.log10(o.counts) for o in orders]
            self.direct = [log - o.base[o.place] for log, o in zip(self.logs, orders, strict=True)]

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each run after the others."""
        scores = np.zeros(len(runs))
        left = np.arange(len(runs))
        above = np.full(len(runs), -1)  # the context just escaped from, one longer
        for length in range(len(self.orders) - 1, -1, -1):
            order = self.orders[length]
            here = runs[left] >> np.uint64(8 * (len(self.orders) - 1 - length))
            found = self.runs[length].find(here)
            hit, fresh = found >= 0, above < 0
            at = hit & fresh
            scores[left[at]] += self.direct[length][found[at]]
            if not fresh.all():
                longer = self.orders[length + 1]
                at = hit & ~fresh
                scores[left[at]] += self.logs[length][found[at]] - longer.lower_base[above[at]]
                at = ~hit & ~fresh
                scores[left[at]] += longer.lower_escape[above[at]]
            left, above, here = left[~hit], above[~hit], here[~hit]
            context = self.contexts[length].find(here & np.uint64((1 << 8 * length) - 1))
            at = (above < 0) & (context >= 0)
            scores[left[at]] += order.escape[context[at]]
            above = context
        if len(left):
            known = above >= 0
            scores[left[known]] -= self.orders[0].lower_base[above[known]]
            scores[left[~known]] -= np.log10(256)
        return scores


class Model(NamedTuple):
    """A trained model, and the word counts behind the baseline.

    ``counts`` holds every byte run of the corpus, ``runs`` the most frequent ones
    with their scores, and ``short`` the counts for the shortest contexts.
    """

    counts: DataFrame
    distinct_runs: int
    short: list[tuple[np.ndarray, np.ndarray]]
    runs: np.ndarray
    run_scores: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    rare_words: DataFrame
    tokens: int
    distinct: int


def _suffix_counts(runs: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the runs cut to a context of ``length`` bytes."""
    found, place = np.unique(runs >> np.uint64(8 * (CONTEXT_BYTES - length)), return_inverse=True)
    return found, np.bincount(place, weights=n, minlength=len(found))


def score_runs(wanted: DataFrame, counts: DataFrame, distinct_runs: int, short: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The log10 probability of each run in column ``key``, by all counts: ``key``, ``score``.

    Runs are dealt out with the counts by the last bytes of their context.  All
    longer contexts that a run can fall back to end in these bytes.
    """
    context = wanted.sparkSession.sparkContext
    shipped = context.broadcast(short)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        keys, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        known, asked = n > 0, keys[n == 0]
        if len(asked):
            longer = [_suffix_counts(keys[known], n[known], i) for i in range(_SHARED_BYTES, CONTEXT_BYTES + 1)]
            scores = Scorer(build([*shipped.value, *longer])).log10(asked)
            yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(scores)], ["key", "score"])

    rows = counts.select("key", "n").unionByName(wanted.select("key", F.lit(0).cast("long").alias("n")))
    last = F.shiftrightunsigned("key", 8 * (CONTEXT_BYTES - _SHARED_BYTES)).bitwiseAND((1 << 8 * _SHARED_BYTES) - 1)
    tasks = max(context.defaultParallelism, distinct_runs // _TASK_RUNS)
    return rows.repartition(tasks, last).mapInArrow(score, "key bigint, score double")


def train(documents: DataFrame, text: str = "text") -> Model:
    """Count the whole corpus and keep on the driver only what is frequent in it."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    counts = count_corpus(documents, text).checkpoint()
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    size = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    tokens = size["n"] or 0
    is_frequent = F.col("n") >= max(1.0, tokens * MIN_WORD_SHARE)
    frequent = words.where(is_frequent).toArrow()

    runs = counts.where(F.col("kind") == _GRAM).select("key", "n")
    suffixes = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("length"), F.shiftrightunsigned("key", 8 * (CONTEXT_BYTES - n)).alias("run"))
                for n in range(_SHARED_BYTES)
            ]
        )
    )
    known = runs.select(suffixes.alias("suffix"), "n").groupBy("suffix").agg(F.sum("n").alias("n"))
    known = known.select("suffix.length", "suffix.run", "n").toArrow()
    length, run, n = (known.column(i).to_numpy() for i in range(3))
    short = [(run[length == i].astype(np.uint64), n[length == i]) for i in range(_SHARED_BYTES)]

    by_bits = dict(runs.groupBy(F.length(F.bin("n"))).count().collect())
    least, shipped = 1 << max(by_bits, default=0), 0
    for bits in sorted(by_bits, reverse=True):
        shipped += by_bits[bits]
        if shipped > MAX_SHIPPED_RUNS:
            break
        least = 1 << (bits - 1)
    distinct_runs = sum(by_bits.values())
    scored = score_runs(runs.where(F.col("n") >= least), runs, distinct_runs, short).toArrow()
    return Model(
        runs,
        distinct_runs,
        short,
        scored.column("key").to_numpy().view(np.uint64) if len(scored) else np.zeros(0, np.uint64),
        scored.column("score").to_numpy(),
        frequent.column("key").to_numpy().view(np.uint64) if len(frequent) else np.zeros(0, np.uint64),
        frequent.column("n").to_numpy(),
        words.where(~is_frequent),
        tokens,
        size["distinct"],
    )


def _counted_by_text(runs: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs at some places, once per text: how many each text has, the runs, and their counts."""
    rows = np.searchsorted(offsets, at, side="right") - 1
    order = np.lexsort((runs[at], rows))
    rows, keys = rows[order], runs[at][order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return np.bincount(rows[first], minlength=len(offsets) - 1), keys[first], np.diff(np.append(first, len(keys)))


def with_scores(documents: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, ``base_score``, ``n_tokens`` and ``n_known``, replacing such columns.

    The other columns are stored with the first scores.  Without ``keep_text`` the
    text is not among them, which saves most of that space.

    A null text is scored as an empty one: one token, its end.  The words that are
    not frequent enough to be broadcast are joined to their counts; none of them
    makes up more than a millionth of the corpus, so no key of that join is hot.
    Byte runs that were not broadcast, or never seen, are scored once each from all
    counts and joined in the same way.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    shipped = spark.sparkContext.broadcast((model.runs, model.run_scores, model.words, model.word_counts))

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent, run_scores, words, counts = shipped.value
        known, table = texts.HashTable(frequent), texts.HashTable(words)
        run_scores = np.append(run_scores, 0.0)
        logs = np.append(np.log10(counts + 1.0), 0.0)
        end = table.find(np.array([_END_OF_TEXT], np.uint64))[0]
        for batch in batches:
            fields: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
            rare, rare_sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            others, times, other_sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for block in texts.blocks(batch):
                found, hashes, runs, ends, outside = _prepare(block)
                place = known.find(runs)
                bits, absent = run_scores[place], place < 0
                bits[outside], absent[outside] = 0.0, False
                for column, values in zip((other_sizes, others, times), _counted_by_text(runs, np.flatnonzero(absent), ends), strict=True):
                    column.append(values)
                place = table.find(hashes)
                fields[0].append(texts.sums_by_text(bits, ends))
                fields[1].append(texts.sums_by_text(logs[place], found.offsets) + logs[end])
                fields[2].append(np.diff(found.offsets) + 1)
                fields[3].append(texts.sums_by_text(place >= 0, found.offsets) + (end >= 0))
                rare.append(hashes[place < 0])
                rare_sizes.append(texts.sums_by_text(place < 0, found.offsets))
            ends = pa.array(np.cumsum(np.concatenate(rare_sizes)), pa.int32())
            columns = [pa.array(np.concatenate(f)) for f in fields]
            columns[2:] = [c.cast(pa.int64()) for c in columns[2:]]
            columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rare).view(np.int64))))
            ends = pa.array(np.cumsum(np.concatenate(other_sizes)), pa.int32())
            pairs = [pa.array(np.concatenate(others).view(np.int64)), pa.array(np.concatenate(times))]
            columns.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(pairs, ["key", "times"])))
            yield pa.StructArray.from_arrays(columns, ["score", "logs", "n_tokens", "n_known", "rare", "runs"])

    kind = "struct<score:double,logs:double,n_tokens:bigint,n_known:bigint,rare:array<bigint>,runs:array<struct<key:bigint,times:bigint>>>"
    found = F.arrow_udf(measure, kind)(texts.utf8(text))
    names = [c for c in documents.columns if keep_text or c != text]
    columns = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.struct()
    scored = documents.select(columns.alias("row"), found.alias("found"))
    scored = scored.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("at", F.explode("found.rare").alias("key")).join(model.rare_words, "key")
    rare = rare.select("at", F.log10(F.col("n") + 1).alias("logs"), F.lit(1).alias("known"), F.lit(0.0).alias("score"))
    runs = scored.select("at", F.inline("found.runs"))
    run_scores = score_runs(runs.select("key").distinct(), model.counts, model.distinct_runs, model.short)
    runs = runs.join(run_scores, "key").select("at", F.lit(0.0).alias("logs"), F.lit(0).alias("known"), (F.col("times") * F.col("score")).alias("score"))
    rare = rare.unionByName(runs).groupBy("at")
    rare = rare.agg(F.sum("logs").alias("rare_logs"), F.sum("known").alias("rare_known"), F.sum("score").alias("rare_score"))
    joined = scored.select("at", "row", *[f"found.{c}" for c in ("score", "logs", "n_tokens", "n_known")]).join(rare, "at", "left")
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * _log_base(model)
    added = {
        "score": F.col("score") + F.coalesce("rare_score", F.lit(0.0)),
        "base_score": base,
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
    }
    kept = [F.col(f"row.`{c}`") for c in names if c.lower() not in added]
    return joined.select(*kept, *[column.alias(name) for name, column in added.items()])


def _log_base(model: Model) -> Column:
    return F.lit(float(np.log10(model.tokens + model.distinct + 1)))
