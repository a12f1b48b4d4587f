"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Every slot of the filter holds one bit per language.  The slots of an n-gram,
combined with AND, give all languages that contain it in one look-up.  A text's
n-grams are counted per language, and each count is corrected for the n-grams
that the filter would return by chance.

An n-gram belongs to a language if it is frequent there, next to the language in
which it is most frequent; so foreign passages in the training texts, and n-grams
that many languages share, do not blur the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm import texts
from tripworks.session import ensure_checkpoint_dir

GRAM_BYTES = 5
#: An n-gram must occur this often in its language, two standard errors above zero,
#: however large the language's texts are ...
MIN_COUNT = 4
#: ... and have this part of its share in the language where it is most frequent.
MIN_PART = 0.5
SLOTS_PER_GRAM = 8
#: The filter's size.  Beyond half a million n-grams it fills up, and more of the
#: counts are corrected away as chance.
MAX_SLOTS = 1 << 22
HASHES = 2
UNDETERMINED = "und"

_BLOCK_BYTES = 2 << 20


class Filter(NamedTuple):
    """``slots[s, p]`` holds the bits of languages 8p to 8p + 7."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _framed(text: Column) -> Column:
    return texts.utf8(F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" ")))


def count_grams(documents: DataFrame, text: str, label: str) -> DataFrame:
    """How often each n-gram occurs per label: ``label``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            codes, names = labels.indices.to_numpy(), labels.dictionary
            for block in texts.blocks(batch.column("text"), _BLOCK_BYTES):
                found = texts.grams(texts.lower(block.data), GRAM_BYTES)
                inside = np.ones(len(found), bool)
                inside[texts.crossing(block.offsets, GRAM_BYTES)] = False
                rows = codes[block.first_row : block.first_row + len(block.offsets) - 1]
                owner = np.repeat(rows, np.diff(block.offsets))
                for code in np.unique(rows):
                    grams, counts = np.unique(found[inside & (owner == code)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(names[int(code)], len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                        ["label", "gram", "n"],
                    )

    labelled = documents.select(_framed(F.col(text)).alias("text"), F.col(label).cast("string").alias("label"))
    parts = labelled.where("label is not null").mapInArrow(count, "label string, gram bigint, n bigint")
    return parts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, text: str = "text", label: str = "lang") -> Filter:
    """Learn a filter from the texts that have a label.

    Spark combines the n-grams into slots, so what reaches the driver is bounded by
    the size of the filter.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    counts = count_grams(documents, text, label).checkpoint()
    totals = counts.groupBy("label").agg(F.sum("n").alias("total")).orderBy("label").toArrow().to_pylist()
    languages = [row["label"] for row in totals]
    if not languages:
        return Filter([], np.zeros((1, 1), np.uint8), np.zeros(0))
    numbers = spark.createDataFrame([(i, r["label"], r["total"]) for i, r in enumerate(totals)], "number int, label string, total bigint")
    shares = counts.join(F.broadcast(numbers), "label").withColumn("share", F.col("n") / F.col("total"))
    chosen = (
        shares.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .where((F.col("n") >= MIN_COUNT) & (F.col("share") >= MIN_PART * F.col("most")))
        .select("gram", "number")
        .checkpoint()
    )
    size = min(MAX_SLOTS, 1 << max(10, int(np.ceil(np.log2(max(1, chosen.count()) * SLOTS_PER_GRAM)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            for at in _places(batch.column("gram").to_numpy().view(np.uint64), size):
                columns = [pa.array(at), pa.array(number // 8), pa.array(1 << number % 8)]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "plane", "bits"])

    placed = chosen.mapInArrow(place, "slot bigint, plane int, bits int").groupBy("slot", "plane").agg(F.bit_or("bits").alias("bits")).toArrow()
    slots = np.zeros((size, -(-len(languages) // 8)), np.uint8)
    slots[placed.column("slot").to_numpy(), placed.column("plane").to_numpy()] = placed.column("bits").to_numpy()
    fill = np.array([((slots[:, i // 8] >> i % 8) & 1).mean() for i in range(len(languages))])
    return Filter(languages, slots, fill**HASHES)


def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = texts.mix(grams)
    for _ in range(HASHES):
        yield (mixed & np.uint64(size - 1)).astype(np.int64)
        mixed = mixed >> np.uint64(32)


def language_shares(model: Filter, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The corrected share of each text's n-grams that each language contains."""
    found = texts.grams(texts.lower(data), GRAM_BYTES)
    outside = texts.crossing(offsets, GRAM_BYTES)
    counts = np.maximum(1, np.diff(offsets) - GRAM_BYTES + 1)
    places = list(_places(found, len(model.slots)))
    shares = np.zeros((len(offsets) - 1, len(model.languages)))
    for plane in range(model.slots.shape[1]):
        bits = np.bitwise_and.reduce([model.slots[at, plane] for at in places])
        bits[outside] = 0
        for number in range(8 * plane, min(8 * plane + 8, len(model.languages))):
            hits = texts.sums_by_text((bits >> (number % 8)) & 1, offsets) / counts
            chance = model.chance[number]
            shares[:, number] = np.clip((hits - chance) / max(1e-9, 1 - chance), 0, 1)
    return shares


def predict(documents: DataFrame, model: Filter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); columns so named are replaced.

    A null text, or one without a letter, is ``und`` with score 0.  Ties go to the
    language that sorts first.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for block in texts.blocks(batch):
                shares = language_shares(model, block.data, block.offsets)
                if model.languages:
                    best.append(shares.argmax(axis=1))
                    scores.append(shares.max(axis=1))
                else:
                    best.append(np.zeros(len(shares), np.int64))
                    scores.append(np.zeros(len(shares)))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))],
                ["lang", "score"],
            )

    guess = F.arrow_udf(decide, "struct<lang:string,score:double>")
    has_letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    judged = documents.withColumn("lang_pred", F.struct(has_letter.alias("known"), guess(_framed(F.col(text))).alias("guess")))
    known, found = F.col("lang_pred.known"), F.col("lang_pred.guess")
    return judged.withColumns(
        {
            "score": F.when(known, found["score"]).otherwise(0.0),
            "lang_pred": F.when(known, found["lang"]).otherwise(UNDETERMINED),
        }
    )
