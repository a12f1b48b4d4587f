"""Exact-size sampling."""

from __future__ import annotations

import pytest

from tripworks.operators.sampling import exact_sample, sample_size


@pytest.mark.parametrize("n, f, k", [(1000, 0.05, 50), (10, 0.05, 1), (10, 1.0, 10), (0, 0.5, 0), (7, 0.5, 3)])
def test_sample_size(n, f, k):
    assert sample_size(n, f) == k


def _source(spark, scratch, n, copies=1):
    """``n`` rows where each value combination occurs ``copies`` times."""
    distinct = max(1, n // copies)
    rows = [(i % distinct, f"v{i % distinct}") for i in range(n)]
    path = f"{scratch}/src"
    spark.createDataFrame(rows, "a long, b string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("n, f", [(1000, 0.05), (10, 0.05), (10, 1.0), (333, 0.5)])
def test_exact_count_and_repeatable(spark, scratch, n, f):
    src = _source(spark, scratch, n)
    first = sorted(tuple(r) for r in exact_sample(src, f).collect())
    assert len(first) == sample_size(n, f)
    assert sorted(tuple(r) for r in exact_sample(src, f).collect()) == first


def test_repeated_rows_drawn_without_replacement(spark, scratch):
    src = _source(spark, scratch, 400, copies=2)
    got = exact_sample(src, 0.5).collect()
    assert len(got) == 200
    counts = {}
    for r in got:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    assert max(counts.values()) <= 2


def test_empty_source(spark, scratch):
    path = f"{scratch}/empty"
    spark.createDataFrame([], "a long, b string").write.parquet(path)
    assert exact_sample(spark.read.parquet(path), 0.5).count() == 0


def test_seed_changes_rows(spark, scratch):
    src = _source(spark, scratch, 500)
    a = {tuple(r) for r in exact_sample(src, 0.1, seed=1).collect()}
    b = {tuple(r) for r in exact_sample(src, 0.1, seed=2).collect()}
    assert len(a) == len(b) == 50 and a != b
