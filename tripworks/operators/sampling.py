"""Exact-size, repeatable sampling without replacement.

``DataFrame.sample`` returns only about ``n * f`` rows, and
``orderBy(rand).limit(k)`` funnels ``k`` rows through one task.  Here every
row gets a 64-bit score from a hash of the seed and the row's position in
its source file (so exact repeats are still distinct rows), and the sample
is the ``k`` rows with the smallest scores:

1. a histogram of the top 16 bits of the score finds the bucket holding
   the ``k``-th smallest score (one small aggregation, also giving ``n``);
2. a second histogram of the next 16 bits inside that bucket narrows it
   to about ``n / 2^32`` rows;
3. rows below the boundary are kept by a plain filter, and only the few
   rows in the boundary cell are ordered to take the remainder.

Only histograms of at most 65,536 rows reach the Spark driver.  The same input,
fraction and seed always give the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 42
_BITS = 16


def sample_size(n: int, fraction: float) -> int:
    """``max(1, floor(n * f))`` for ``0 < f < 1``; all rows for ``f >= 1``; 0 for no rows."""
    if n <= 0 or fraction <= 0:
        return 0
    if fraction >= 1:
        return n
    return max(1, math.floor(n * fraction))


def _with_score(df: DataFrame, seed: int, row_key: list[Column] | None) -> DataFrame:
    key = row_key or [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    keyed = df.select("*", *[k.alias(f"_sample_key{i}") for i, k in enumerate(key)])
    score = F.xxhash64(F.lit(seed), *[F.col(f"_sample_key{i}") for i in range(len(key))])
    # Buckets follow the unsigned order of the score.  Rows sharing both
    # buckets share the top 32 bits, so the signed score orders them correctly.
    return keyed.withColumns(
        {
            "_score": score,
            "_b1": F.shiftrightunsigned(score, 64 - _BITS),
            "_b2": F.shiftrightunsigned(score, 64 - 2 * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1)),
        }
    )


def _boundary(histogram: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Bucket holding the ``k``-th smallest row, and how many rows precede it."""
    before = 0
    for bucket, count in sorted(histogram):
        if before + count >= k:
            return bucket, before
        before += count
    raise ValueError("sample size exceeds the row count")


def exact_sample(
    df: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    row_key: list[Column] | None = None,
) -> DataFrame:
    """Exactly ``sample_size(n, fraction)`` distinct rows of ``df``.

    ``row_key`` identifies rows; by default it is the source file's name and row
    index of a file scan, so ``df`` should come straight from a reader.
    """
    columns = df.columns
    if fraction >= 1:
        return df
    scored = _with_score(df, seed, row_key)
    hist1 = [(r["_b1"], r["n"]) for r in scored.groupBy("_b1").agg(F.count(F.lit(1)).alias("n")).collect()]
    n = sum(c for _, c in hist1)
    k = sample_size(n, fraction)
    if k == 0:
        return df.limit(0)
    b1, before1 = _boundary(hist1, k)
    inside = scored.filter(F.col("_b1") == b1)
    hist2 = [(r["_b2"], r["n"]) for r in inside.groupBy("_b2").agg(F.count(F.lit(1)).alias("n")).collect()]
    b2, before2 = _boundary(hist2, k - before1)
    remainder = k - before1 - before2
    below = scored.filter((F.col("_b1") < b1) | ((F.col("_b1") == b1) & (F.col("_b2") < b2)))
    order = [F.col("_score")] + [F.col(c) for c in scored.columns if c.startswith("_sample_key")]
    edge = scored.filter((F.col("_b1") == b1) & (F.col("_b2") == b2)).orderBy(*order).limit(remainder)
    return below.select(*columns).unionByName(edge.select(*columns))
