"""Quality rules: text statistics and bands of compression ratios.

Repetitive text compresses too well, and random or encoded text hardly at all.
How far normal prose compresses depends on its length, so each length has its own
band, whose upper limit follows from how the documents of that length compress.  A
document is judged whole and in fixed chunks, as a bad stretch within a
long document hardly moves the ratio of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm import texts


class Band(NamedTuple):
    """Texts of ``min_bytes`` or more should compress ``low`` to ``high`` times."""

    min_bytes: int
    low: float
    high: float


#: Below 200 bytes the frame's overhead hides incompressible text.
BANDS = (Band(0, 0.0, 3.0), Band(200, 1.02, 3.5), Band(1_000, 1.4, 4.5), Band(5_000, 1.5, 6.0))
#: From this size on, texts are compared with others of their length.
MIN_COMPARED_BYTES = 200
#: A text may compress better than the median of its length by so many times the
#: distance from the lower quartile to the median.  Repetitive texts lie above the
#: median, so they hardly widen that distance.
MAX_SPREADS = 6.0
#: That distance counts as this share of the median at least: in a collection full
#: of copies it can be zero.
MIN_SPREAD = 0.01
#: Lengths with fewer documents are judged together with the lengths next to them.
MIN_COMPARED = 30
CHUNK_BYTES = 4096
CHUNK_BAND = Band(CHUNK_BYTES, 1.4, 5.0)
#: A document fails if more than this share of its chunks is out of band.
MAX_BAD_CHUNKS = 0.25
LEVEL = 3

_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray, found: texts.Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = texts.word_hashes(data, texts.Words(starts, ends, offsets))
    first = texts.distinct_by_text(hashes, rows)
    size = len(offsets) - 1
    return np.bincount(rows, minlength=size) - np.bincount(rows[first], minlength=size)


def _repeated_words(data: np.ndarray, found: texts.Words) -> np.ndarray:
    """Words in three-word windows that their text has twice or more."""
    counts = np.diff(found.offsets)
    if len(found.starts) < 3:
        return np.zeros(len(counts), np.int64)
    hashes = texts.word_hashes(data, found)
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(rows[2:] == rows[:-2])
    windows = texts.mix(texts.mix(hashes[whole] + np.uint64(1)) + hashes[whole + 1]) + hashes[whole + 2]
    keyed = texts.mix(windows + texts.mix(rows[whole].astype(np.uint64)))
    _, inverse, times = np.unique(keyed, return_inverse=True, return_counts=True)
    again = whole[times[inverse] > 1]
    covered = np.zeros(len(hashes), bool)
    for step in range(3):
        covered[again + step] = True
    return texts.sums_by_text(covered, found.offsets)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    found = texts.words(data, offsets)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[found.starts] += 1
    edge[found.ends] -= 1
    in_word = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    return [
        np.diff(found.offsets),
        texts.sums_by_text(in_word & ((data & 0xC0) != 0x80), offsets),
        texts.sums_by_text(_SYMBOL[data], offsets),
        _duplicate_lines(data, offsets, found),
        _repeated_words(data, found),
    ]


def _ratio(compressor: zstandard.ZstdCompressor, text: bytes | memoryview) -> float:
    return len(text) / len(compressor.compress(text)) if len(text) else 0.0


def in_bands(text: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The whole text's ratio, and the share of its chunks out of band.

    The last chunk ends with the text and may overlap the one before.  Texts
    shorter than a chunk have none.
    """
    last = len(text) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    chunks = [text[at : at + CHUNK_BYTES] for at in starts]
    bad = sum(not CHUNK_BAND.low <= _ratio(compressor, c) <= CHUNK_BAND.high for c in chunks)
    return _ratio(compressor, text), bad / max(1, len(chunks))


def _measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(len(_LONGS) + 2)]
        for block in texts.blocks(batch):
            for column, values in zip(columns, _statistics(block.data, block.offsets), strict=False):
                column.append(values)
            view = memoryview(block.data)
            ratios = [in_bands(view[a:b], compressor) for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
            columns[-2].append(np.array([r for r, _ in ratios]))
            columns[-1].append(np.array([b for _, b in ratios]))
        types = [pa.int64()] * len(_LONGS) + [pa.float64()] * 2
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate(c)).cast(t) for c, t in zip(columns, types, strict=True)],
            [*_LONGS, "zstd_ratio", "bad_chunks"],
        )


def measures(text: str | Column) -> Column:
    """Statistics and compression of a text column, as one struct; null is empty."""
    kind = ",".join([*(f"{name}:bigint" for name in _LONGS), "zstd_ratio:double,bad_chunks:double"])
    return F.arrow_udf(_measure, f"struct<{kind}>")(texts.utf8(text))


def base_failed(found: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def _bytes(text: str) -> Column:
    return F.octet_length(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _length_class(n_bytes: Column) -> Column:
    """Two classes for each doubling of the length."""
    return F.floor(2 * F.log2(n_bytes)).cast("int")


def _whole_ratios(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        yield pa.array([_ratio(compressor, memoryview(value.as_buffer())) for value in batch], pa.float64())


def upper_limits(documents: DataFrame, text: str = "text") -> dict[int, float]:
    """How far a text of each length class may compress, judged by all documents.

    A collection of fewer than :data:`MIN_COMPARED` documents has no such limits.
    """
    sized = documents.where(_bytes(text) >= MIN_COMPARED_BYTES)
    ratio = F.least(F.arrow_udf(_whole_ratios, "double")(texts.utf8(text)), F.lit(max(band.high for band in BANDS)))
    steps = sized.select(_length_class(_bytes(text)).alias("length"), F.round(ratio * 1000).cast("int").alias("step"))
    counted = steps.groupBy("length", "step").count().orderBy("length", "step").toArrow()
    lengths, step, n = (counted.column(i).to_numpy() for i in range(3))
    limits = {}
    for length in np.unique(lengths):
        distance = np.abs(lengths - length)
        reach = next((r for r in np.unique(distance) if n[distance <= r].sum() >= MIN_COMPARED), None)
        if reach is not None:
            near = np.flatnonzero(distance <= reach)
            near = near[np.argsort(step[near])]
            below = np.cumsum(n[near])
            quartile, middle = step[near][np.searchsorted(below, below[-1] * np.array([0.25, 0.5]))] / 1000
            limits[int(length)] = float(middle + MAX_SPREADS * max(middle - quartile, MIN_SPREAD * middle))
    return limits


def in_compression_bands(found: Column, n_bytes: Column, limits: dict[int, float]) -> Column:
    """Whether a text's ratios fit its length, with ``limits`` from :func:`upper_limits`."""
    ratio, fits = found["zstd_ratio"], F.lit(False)
    for band, following in zip(BANDS, [*BANDS[1:], None], strict=True):
        here = n_bytes >= band.min_bytes
        here = here & (n_bytes < following.min_bytes) if following else here
        fits = fits | (here & ratio.between(band.low, band.high))
    if limits:
        upper = F.create_map(*[F.lit(value) for pair in limits.items() for value in pair])[_length_class(n_bytes)]
        fits = fits & ((n_bytes < MIN_COMPARED_BYTES) | upper.isNull() | (ratio <= upper))
    return fits & (found["bad_chunks"] <= MAX_BAD_CHUNKS)


def with_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept``; columns so named are replaced.

    A null or empty text has no words and is not kept.
    """
    found, limits = F.col("n_words"), upper_limits(documents, text)
    measured = documents.withColumn("n_words", measures(text))
    fields = [*_LONGS[1:], "zstd_ratio", "bad_chunks"]
    failed = base_failed(found)
    return measured.withColumns(
        {name: found[name] for name in fields}
        | {"base_failed": failed, "kept": ~failed & in_compression_bands(found, _bytes(text), limits), "n_words": found["n_words"]}
    )


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """Only the documents that pass the quality rules, with their columns as they are."""
    found, limits = measures(text), upper_limits(documents, text)
    return documents.where(~base_failed(found) & in_compression_bands(found, _bytes(text), limits))
