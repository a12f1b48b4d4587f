"""Importance resampling: draw the documents that most resemble a target collection.

Runs of words are hashed into buckets.  A bucket's gain says how much more frequent
it is in the target than in the documents; a document's weight is the mean gain of
its runs, looked up in one array.  Gumbel noise from the document's id is added, so
the highest scores are a weighted sample without replacement.

To find the lowest score drawn, a quantile sketch brackets it.  Exact counts outside
the bracket confirm or widen it, and only the rows within are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm import texts
from tripworks.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Weights and scores are whole thousandths.
SCALE = 1000
#: The sketch errs by one in so many ranks; the first bracket is twice as wide.
SKETCH_ACCURACY = 10_000

_LONG_RUN = 64
_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = (_CRC_TABLE >> 1) ^ (np.uint32(0xEDB88320) * (_CRC_TABLE & 1))


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The crc32 of many byte ranges, advancing all of them by one byte a step."""
    lengths = ends - starts
    order = np.argsort(-lengths)
    found = np.full(len(order), 0xFFFFFFFF, np.uint32)
    falling, at = -lengths[order], starts[order]
    for step in range(min(int(lengths.max(initial=0)), _LONG_RUN)):
        left = int(np.searchsorted(falling, -step))
        found[:left] = _CRC_TABLE[(found[:left] ^ data[at[:left] + step]) & 0xFF] ^ (found[:left] >> 8)
    result = np.empty_like(found)
    result[order] = ~found
    for i in np.flatnonzero(lengths > _LONG_RUN):
        result[i] = crc32(data[starts[i] : ends[i]])
    return result


class Features(NamedTuple):
    """The features of a block: the text and the bucket of each, and words by text."""

    rows: np.ndarray
    buckets: np.ndarray
    words: np.ndarray


def features(block: texts.Block, max_words: int) -> Features:
    """All runs of 1 to ``max_words`` words, joined by one space, with repeats.

    Words are runs of letters and digits, A-Z in lower case; any character beyond
    ASCII counts as a letter.
    """
    data = texts.lower(block.data)
    found = texts.words(data, block.offsets, texts.IS_PUNCTUATION)
    lengths = found.ends - found.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[np.repeat(starts, lengths) + within] = data[np.repeat(found.starts, lengths) + within]
    counts = np.diff(found.offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    rows, buckets = [], []
    for size in range(1, max_words + 1):
        first = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :])
        last = first + size - 1
        rows.append(row[first])
        buckets.append(checksums(joined, starts[first], starts[last] + lengths[last]) % BUCKETS)
    return Features(np.concatenate(rows), np.concatenate(buckets), counts)


def bucket_counts(documents: DataFrame, text: str = "text", max_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in texts.blocks(batch.column(0)):
                total += np.bincount(features(block, max_words).buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = documents.select(texts.utf8(text)).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, from its counts in the documents and in the target."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([floor(SCALE * log((t + 1.0) * all_documents / ((s + 1.0) * all_target))) for s, t in pairs], np.int64)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise that depends on the seed and the id alone; a null id is empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(part)))


def with_scores(
    documents: DataFrame, gains: np.ndarray, seed: int, doc_id: str = "doc_id", text: str = "text", max_words: int = 1
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score``, replacing such columns.

    A text without words, empty or null has no features and the weight 0.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
            for block in texts.blocks(batch):
                found = features(block, max_words)
                sizes = np.bincount(found.rows, minlength=len(found.words))
                sums = np.bincount(found.rows, weights=shipped.value[found.buckets], minlength=len(found.words))
                weights = sums.astype(np.int64) // np.maximum(sizes, 1)
                for column, values in zip(columns, (found.words, sizes, weights), strict=True):
                    column.append(values)
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_words", "n_features", "weight"])

    found = F.arrow_udf(weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(texts.utf8(text))
    added = ("n_words", "n_features", "weight", "score")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    weighed = documents.select(*kept, noise(doc_id, seed).alias("score"), found.alias("found"))
    fields = [F.col(f"found.{name}").alias(name) for name in added[:3]]
    return weighed.select(*kept, *fields, (F.col("found.weight") + F.col("score")).alias("score"))


def with_ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, counted from 1 in a total order, without sorting in one task.

    The rows are sorted in ranges; what stands before a range is known once all
    ranges are counted.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    placed = rows.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    task, before, starts = F.shiftright("rank", 33), 0, []
    for part in sorted(placed.groupBy(task.alias("task")).count().collect()):
        starts.append((part["task"], before))
        before += part["count"]
    offsets = F.broadcast(spark.createDataFrame(starts, "task bigint, before bigint"))
    joined = placed.withColumn("task", task).join(offsets, "task")
    within = F.col("rank").bitwiseAND((1 << 33) - 1)
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("before") + within + 1).alias("rank"))


class Cutoff(NamedTuple):
    """The last row drawn."""

    score: int
    doc_id: int


def find_cutoff(scored: DataFrame, drawn: int, rows: int, doc_id: str = "doc_id") -> Cutoff:
    """The row with the rank ``drawn`` among ``rows``, by falling score and rising id."""
    share, width = 1 - drawn / rows, 2 / SKETCH_ACCURACY
    while True:
        at = [max(share - width, 0.0), min(share + width, 1.0)]
        sketch = F.percentile_approx("score", at, SKETCH_ACCURACY)
        (low, high), least, most = scored.select(sketch, F.min("score"), F.max("score")).first()
        low, high = least if at[0] == 0 else low, most if at[1] == 1 else high
        outside = scored.agg(F.count_if(F.col("score") > high).alias("above"), F.count_if(F.col("score") < low).alias("below")).first()
        if outside["above"] < drawn <= rows - outside["below"]:
            break
        width *= 8
    bracket = scored.where(F.col("score").between(low, high)).select("score", doc_id)
    ranked = with_ranks(bracket, F.desc("score"), F.asc_nulls_last(doc_id))
    return Cutoff(*ranked.where(F.col("rank") == drawn - outside["above"]).select("score", doc_id).first())


def draw(scored: DataFrame, percent: int, min_words: int, doc_id: str = "doc_id") -> DataFrame:
    """Rank the drawn documents: ``rank`` is 1, 2, 3... by falling score, else null.

    Drawn are ``percent`` of the documents with ``min_words`` words or more, rounded
    down.  Equal scores go by rising id, null ids last.  Of repeated rows as many
    are drawn as fit.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.drop("rank").checkpoint()
    eligible = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    rows = scored.where(eligible).count()
    wanted = percent * rows // 100
    unranked = F.lit(None).cast("bigint").alias("rank")
    if wanted == 0:
        return scored.select("*", unranked)
    last = find_cutoff(scored.where(eligible), wanted, rows, doc_id)
    by_id = F.lit(True) if last.doc_id is None else F.coalesce(F.col(doc_id) <= last.doc_id, F.lit(False))
    within = eligible & ((F.col("score") > last.score) | ((F.col("score") == last.score) & by_id))
    ranked = with_ranks(scored.where(within), F.desc("score"), F.asc_nulls_last(doc_id))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~within).select("*", unranked))
