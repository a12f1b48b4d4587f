"""Toxicity scores from character n-grams, weighted by naive Bayes.

A text's features are the byte n-grams it contains, once each: a few bad words
count the same in a long text as in a short one.  Each feature is scaled by its
log-count ratio, how much likelier it is in toxic texts than in others, and a
logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm import texts

#: Long n-grams tell apart words that share a common beginning.
GRAM_BYTES = (5, 7)
#: The model is fitted to about this many labelled texts at most, chosen by hash.  All
#: n-grams that tell these apart are used, so this bounds the model too.
MAX_LABELLED = 1 << 16
#: Added to every count, so that no ratio is infinite.
SMOOTHING = 1.0
#: An n-gram's log-count ratio must be this many standard errors from zero.
#: Rarer n-grams tell the training texts apart by chance, and only those.
MIN_SIGNIFICANCE = 4.0
REGULARISATION = 0.001

#: Text counted at once.  Framed texts have two bytes or more, so the number of a
#: text within its block takes one bit less than the block's size.
_BLOCK_BYTES = 1 << 20
_ROW_BITS = 21
#: Rows that a counting task hands to Spark at once.
_COUNTED_ROWS = 1 << 16


class Model(NamedTuple):
    """Log-odds of a text: ``bias`` plus the weights of the n-grams it contains."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def _framed(text: Column) -> Column:
    return texts.utf8(F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" ")))


def _gram_ids(lowered: np.ndarray, size: int) -> np.ndarray:
    """A 43-bit hash of the n-gram at each position.

    With the number of its text it fits 64 bits, so one plain sort finds the
    distinct n-grams of every text of a block.
    """
    ids = texts.grams(lowered, size)
    ids *= np.uint64(0x9E3779B97F4A7C15)
    ids >>= np.uint64(_ROW_BITS)
    return ids


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _counted(block: texts.Block, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(n-grams, texts labelled 1, all texts) of a block, each text once, size by size."""
    lowered = texts.lower(block.data)
    owner = np.repeat(np.arange(len(labels), dtype=np.uint32), np.diff(block.offsets))
    for size in GRAM_BYTES:
        keyed = _gram_ids(lowered, size)  # changed in place: a block's n-grams take eight times its size
        keyed <<= np.uint64(_ROW_BITS)
        keyed |= owner
        keyed = np.delete(keyed, texts.crossing(block.offsets, size))
        keyed.sort()
        keyed = keyed[_changes(keyed)]
        grams = keyed >> np.uint64(_ROW_BITS)
        keyed &= np.uint64((1 << _ROW_BITS) - 1)
        toxic = np.zeros(len(keyed) + 1, np.int32)
        np.cumsum(labels[keyed], out=toxic[1:])
        del keyed
        starts = _changes(grams)
        ends = np.append(starts[1:], len(grams))[: len(starts)]
        yield grams[starts], toxic[ends] - toxic[starts], ends - starts


def gram_documents(documents: DataFrame, text: str, label: str) -> DataFrame:
    """In how many texts of either class each n-gram occurs: ``gram``, ``toxic``, ``other``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            for block in texts.blocks(batch.column("text"), _BLOCK_BYTES):
                marks = labels[block.first_row : block.first_row + len(block.offsets) - 1]
                for grams, toxic, total in _counted(block, marks):
                    for at in range(0, len(grams), _COUNTED_ROWS):
                        part = slice(at, at + _COUNTED_ROWS)
                        columns = [pa.array(c[part].astype(np.int64)) for c in (grams, toxic, total - toxic)]
                        yield pa.RecordBatch.from_arrays(columns, ["gram", "toxic", "other"])

    labelled = documents.select(_framed(F.col(text)).alias("text"), F.col(label).cast("double").alias("label"))
    parts = labelled.where("label in (0, 1)").mapInArrow(count, "gram bigint, toxic bigint, other bigint")
    return parts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def train(documents: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Fit a model to the texts labelled 0 or 1; other rows are left out.

    With labels of one class only, every text scores that class's share.
    """
    spark = documents.sparkSession
    labelled = documents.where(F.col(label).isin(0, 1))
    parts = 1 << 20
    share = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    labelled = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(parts)) < int(share * parts))
    sizes = labelled.agg(F.sum(F.col(label).cast("long")).alias("toxic"), F.count("*").alias("all")).first()
    toxic, other = sizes["toxic"] or 0, (sizes["all"] or 0) - (sizes["toxic"] or 0)
    if not toxic or not other:
        odds = np.log((toxic + SMOOTHING) / (other + SMOOTHING))
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(odds))
    in_toxic = (F.col("toxic") + SMOOTHING) / (toxic + 2 * SMOOTHING)
    in_other = (F.col("other") + SMOOTHING) / (other + 2 * SMOOTHING)
    error = F.sqrt(1 / (F.col("toxic") + SMOOTHING) + 1 / (F.col("other") + SMOOTHING))
    ratio = F.log(in_toxic / in_other)
    chosen = (
        gram_documents(labelled, text, label)
        .where(F.abs(ratio) / error >= MIN_SIGNIFICANCE)
        .select("gram", ratio.alias("ratio"))
        .toArrow()
    )
    order = np.argsort(chosen.column("gram").to_numpy())  # sorting in Spark would count everything twice
    grams = chosen.column("gram").to_numpy()[order].astype(np.uint64)
    ratios = chosen.column("ratio").to_numpy()[order]
    if not len(grams):
        return Model(grams, np.zeros(0), float(np.log(toxic / other)))
    shipped = spark.sparkContext.broadcast(grams)

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = texts.HashTable(shipped.value)
        for batch in batches:
            for block in texts.blocks(batch):  # the n-grams of a whole batch can take more memory than its texts
                yield _known_lists(table, block)

    terms = F.arrow_udf(features, "array<int>")(_framed(F.col(text))).cast("array<string>")
    rows = labelled.select(F.col(label).cast("double").alias("label"), terms.alias("terms"))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(grams))], "terms", "contained")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="contained", outputCol="features")
    table = scaled.transform(vectors.setBinary(True).transform(rows)).select("label", "features").persist()
    try:  # fitting reads its rows more than once
        fit = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=60).fit(table)
    finally:
        table.unpersist()
    return Model(grams, fit.coefficients.toArray() * ratios, float(fit.intercept))


def _known(table: texts.HashTable, block: texts.Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature number) of the model's n-grams in each text, once each."""
    lowered, pairs = texts.lower(block.data), []
    for size in GRAM_BYTES:
        at, numbers = table.held(_gram_ids(lowered, size))
        rows = np.searchsorted(block.offsets, at, side="right") - 1
        inside = at + size <= block.offsets[rows + 1]
        pairs.append(rows[inside] * np.int64(len(table.slots)) + numbers[inside])
    return np.divmod(np.unique(np.concatenate(pairs)), len(table.slots))


def _known_lists(table: texts.HashTable, block: texts.Block) -> pa.ListArray:
    """For each text of a block, the numbers of the model's n-grams in it."""
    rows, numbers = _known(table, block)  # in the order of the texts
    ends = np.searchsorted(rows, np.arange(len(block.offsets)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers.astype(np.int32)))


def score(text: str | Column, model: Model, documents: DataFrame) -> Column:
    """The probability (0 to 1) that a text is toxic; null and empty get the bias's."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped.value
        table = texts.HashTable(model.grams)
        for batch in batches:
            scores = [np.zeros(0)]
            for block in texts.blocks(batch):
                rows, numbers = _known(table, block)
                odds = np.bincount(rows, weights=model.weights[numbers], minlength=len(block.offsets) - 1)
                scores.append(1 / (1 + np.exp(-np.clip(odds + model.bias, -500, 500))))
            yield pa.array(np.concatenate(scores))

    return F.arrow_udf(evaluate, "double")(_framed(F.col(text) if isinstance(text, str) else text))


def keep_civil(documents: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """Only the documents that score below ``limit``, with their columns as they are.

    A model without n-grams, for want of labels, tells no text from another; then
    all documents stay.
    """
    if not len(model.grams):
        return documents
    return documents.where(score(text, model, documents) < limit)
