"""Sampling, search and exact copies against plain-Python versions.

All texts written here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripworks.llm import exact_copies, fuse, jobs, resampling, search, texts

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \t\n", "?!", "a", "A", "Tab\there", "Tab  here", "Ünï ñandú 日本 7", "x" * 70_000, "long text " * 9_000]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a repeated row, two null ids and clashing columns."""
    rows = [(i if i not in (3, 6) else None, t, "mine", 7) for i, t in enumerate(ODD_TEXTS)] + [(4, "a", "mine", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank int")


def rows_of(spark, folder, name, *columns):
    return [tuple(r) for r in jobs.table(spark, folder, name).select(*columns).collect()]


def test_checksums_equal_zlib():
    data = np.frombuffer(random.Random(3).randbytes(3000), np.uint8)
    starts = np.array([0, 5, 5, 90, 700, 2999, 3000])
    ends = np.array([0, 6, 69, 155, 2900, 3000, 3000])
    found = resampling.checksums(data, starts, ends).tolist()
    assert found == [crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def test_runs_of_words_stay_within_their_text(spark):
    frame = spark.createDataFrame([("One two,THREE",), ("four",), (None,), ("",)], "text string")
    expected = Counter(crc32(f.encode()) % resampling.BUCKETS for f in ["one", "two", "three", "one two", "two three", "one two three", "four"])
    found = resampling.bucket_counts(frame, max_words=3)
    assert {i: n for i, n in enumerate(found.tolist()) if n} == expected


def test_resampling_equals_plain_python(spark, folder):
    documents = rows_of(spark, folder, "documents", "doc_id", "text")
    counts = {i: terms(t) for i, t in documents}
    bucket = lambda word: crc32(word.encode()) % 10_000
    s = Counter(bucket(w) for words in counts.values() for w in words)
    t = Counter(bucket(w) for (text,) in rows_of(spark, folder, "benchmark", "text") for w in terms(text))
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    expected = {}
    for i, words in counts.items():
        weight = sum(gain(bucket(w)) for w in words) // len(words) if words else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-e[2], i) for i, e in expected.items() if e[0] >= 20)
    for rank, (_, i) in enumerate(fit[: len(fit) * 10 // 100], 1):
        expected[i][3] = rank
    found = jobs.resampling_scores(spark, folder).collect()
    assert len(found) == len(documents)
    assert {r[0]: list(r[1:]) for r in found} == expected


def test_drawing_with_ties_repeats_and_odd_rows(spark, odd):
    tied = spark.range(1000).select((F.col("id") % 500).alias("doc_id"), F.lit(30).alias("n_words"), F.lit(5).alias("score"))
    drawn = resampling.draw(tied, percent=10, min_words=20).where("rank is not null").orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in drawn] == [(i + 1, i // 2) for i in range(100)]
    scored = resampling.with_scores(odd, np.ones(resampling.BUCKETS, np.int64), seed=1)
    assert {(r.n_features, r.weight) for r in scored.where("n_words = 0").collect()} == {(0, 0)}
    assert resampling.draw(scored, percent=50, min_words=1).where("rank is not null").count() == 4
    for empty in (scored.limit(0), scored.where("n_words = 0")):
        assert resampling.draw(empty, percent=50, min_words=1).where("rank is not null").count() == 0


def ranked(documents, queries, top):
    """All scores of all documents, sorted."""
    held = [(i, Counter(terms(t))) for i, t in documents]
    held = [(i, c) for i, c in held if c]
    n_documents, n_terms = len(held), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms(text))
    found = set()
    for item, asked in wanted.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n_documents // n_terms
            parts = [
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in asked
                if t in c
            ]
            if sum(parts) > 0:
                scores.append((-sum(parts), i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_search_equals_scoring_every_document(spark, folder, monkeypatch):
    documents = rows_of(spark, folder, "documents", "doc_id", "text")
    queries = rows_of(spark, folder, "benchmark", "item_id", "text")
    expected = ranked(documents, queries, 50)
    assert {tuple(r) for r in jobs.benchmark_search(spark, folder).collect()} == expected
    monkeypatch.setattr(search, "BLOCK_QUERIES", 7)
    few = search.best_documents(jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "benchmark"), top=50)
    assert {tuple(r) for r in few.collect()} == expected


def test_segments_and_blocks_skip_nothing_that_ranks(monkeypatch):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    made = [(i, " ".join(rng.choices(words, [1 / (1 + j) for j in range(60)], k=rng.randint(1, 40)))) for i in range(3000)]
    asked = [(i, " ".join(rng.sample(words, 8))) for i in range(9)]
    monkeypatch.setattr(search, "_SEGMENT_CELLS", 60 * 400)
    hash_of = {w: search._terms(next(texts.blocks(pa.array([w.encode()]))))[1][0] for w in words}
    word_of = {h: w for w, h in hash_of.items()}
    hashes = np.unique([hash_of[w] for _, text in asked for w in text.split()])
    own = [np.searchsorted(hashes, np.unique([hash_of[w] for w in text.split()])) for _, text in asked]
    counts = [Counter(t.split()) for _, t in made]
    held_by = [sum(word_of[h] in c for c in counts) for h in hashes]
    weights = np.array([math.floor(1000 * math.log((2 * 3000 + 2) / (2 * n + 1))) for n in held_by])
    statistics = search.Statistics(3000, sum(c.total() for c in counts), weights)
    searcher = search.Searcher(search.Queries([i for i, _ in asked], hashes, own), statistics, np.zeros(9, np.int64), 10)
    for block in texts.blocks(pa.array([t.encode() for _, t in made]), 5000):
        searcher.add(block, np.arange(block.first_row, block.first_row + len(block.offsets) - 1))
    searcher.search()
    found = {(q, rank, i, s) for q, (scores, ids) in enumerate(searcher.best) for rank, (s, i) in enumerate(zip(scores.tolist(), ids.tolist()), 1)}
    assert found == ranked(made, asked, 10)


def test_search_with_odd_rows(spark, odd):
    queries = spark.createDataFrame([(1, "a"), (1, "TAB"), (None, "here"), (2, None), (3, "absent"), (4, "7 日本")], "item_id long, text string")
    found = {(r.item_id, r.doc_id) for r in search.best_documents(odd, queries, top=20).collect()}
    assert found == {(1, 4), (1, 5), (1, None), (1, 7), (None, None), (None, 7), (4, 8)}
    assert search.best_documents(odd.limit(0), queries, top=20).collect() == []
    assert search.best_documents(odd, queries.limit(0), top=20).collect() == []


def test_filters_hold_their_keys_and_few_others():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 10, 1000, 150_000):
        keys = rng.integers(0, 2**63, size, dtype=np.uint64)
        built = fuse.build(np.append(keys, keys[:1]))
        assert fuse.holds(built, keys).all()
        assert fuse.holds(built, rng.integers(0, 2**63, 100_000, dtype=np.uint64)).mean() < 0.006
    assert len(built.table) < 1.3 * size


def equal_texts(documents):
    """Every document with its group, by comparing whole normalised texts."""
    groups = defaultdict(list)
    for i, text in documents:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    found = []
    for text, members in groups.items():
        keep = min((i for i in members if i is not None), default=None)
        found += [(i, keep, len(members), i == keep, sha256(text.encode()).hexdigest()) for i in members]
    return Counter(found)


def test_copies_equal_whole_text_comparison(spark, folder):
    documents = rows_of(spark, folder, "documents", "doc_id", "text")
    assert Counter(tuple(r) for r in jobs.copy_groups(spark, folder).collect()) == equal_texts(documents)


@pytest.mark.parametrize("stored", ["doc_id % 2 = 0", "doc_id is null", "true", "false"])
def test_copies_across_and_within_batches(spark, odd, scratch, stored):
    known = F.coalesce(F.expr(stored), F.lit(False))
    snapshot = exact_copies.write_snapshot(odd.where(known), f"{scratch}/snapshot")
    found = exact_copies.with_new_batch(odd.where(~known), snapshot).collect()
    assert Counter(tuple(r) for r in found) == equal_texts([(r.doc_id, r.text) for r in odd.collect()])
