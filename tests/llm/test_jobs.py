"""The text jobs over whole tables, against plain-Python versions of what they return."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tripworks.llm import jobs

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return dict(map(tuple, jobs.table(spark, folder, "documents").select("doc_id", "text").collect()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_token_digests(spark, folder, documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.no_truncation()
    plain.no_padding()
    expected = {}
    for doc_id, text in documents.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(plain.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in jobs.token_digests(spark, folder).collect()} == expected


def test_url_verdicts(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = jobs.table(spark, folder, "pages").select("page_id", "url").collect()
    expected = []
    for page_id, url in pages:
        _, found, rest = (url or "").partition("://")
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest if found else "").groups()
        host = host.translate(ASCII_LOWER)
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        expected.append((page_id, host, path, rule, rules.get(rule, "allow")))
    assert Counter(map(tuple, jobs.url_verdicts(spark, folder).collect())) == Counter(expected)


def test_base_scores(spark, folder, documents):
    tokens = {i: [*WORD.findall((t or "").translate(ASCII_LOWER)), None] for i, t in documents.items()}
    counts = Counter(t for i, found in tokens.items() if crc32(str(i).encode()) % 7 != 2 for t in found)
    total, distinct = counts.total(), len(counts)
    rows = jobs.text_scores(spark, folder).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        found = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in found)
        known = sum(counts[t] > 0 for t in found)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (crc32(str(row.doc_id).encode()) % 7 == 2, len(found), known, total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_quality_statistics(spark, folder, documents):
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(documents)
    for row in rows:
        text = documents[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_conversation_digests(spark, folder):
    given = jobs.table(spark, folder, "conversations")
    # Rows with equal turns have no order of their own, so each turn is kept once here.
    given = given.dropDuplicates(["conv_id", "turn"]).where("turn is not null").select("conv_id", "turn", "role", "text").checkpoint()
    turns = defaultdict(list)
    for conv_id, _, role, text in given.orderBy("conv_id", "turn").collect():
        turns[conv_id].append((role or "", text or ""))
    got = jobs.conversation_digests(given)
    assert got._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 2
    rows = {r.conv_id: r for r in got.collect()}
    assert rows.keys() == turns.keys()
    for conv_id, found in turns.items():
        loss = "".join(text for role, text in found if role == "assistant")
        expected = (len(found), digest("".join(f"{r}\n{t}\n" for r, t in found)), len(loss), digest(loss))
        assert tuple(rows[conv_id])[1:5] == expected


def test_jobs_over_empty_tables(spark, scratch, folder):
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        jobs.table(spark, folder, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (
        *(jobs.token_digests, jobs.url_verdicts, jobs.text_scores, jobs.language_guesses, jobs.page_texts, jobs.toxicity_scores),
        *(jobs.similar_groups, jobs.quality_verdicts, jobs.benchmark_leaks, jobs.resampling_scores, jobs.benchmark_search, jobs.copy_groups),
    ):
        assert job(spark, scratch).collect() == [], job.__name__
    assert jobs.conversation_digests(spark.read.parquet(f"{scratch}/conversations.parquet")).collect() == []


def test_predictions_of_held_out_documents(spark, folder, documents):
    found = jobs.language_guesses(spark, folder).join(jobs.table(spark, folder, "documents").select("doc_id", "lang", F.length("text").alias("size")), "doc_id")
    unseen = found.where("held_out and lang is not null and size > 200")
    assert unseen.where("lang_pred = lang").count() >= 0.95 * unseen.count()
    scores = jobs.toxicity_scores(spark, folder).collect()
    assert len(scores) == len(documents) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
