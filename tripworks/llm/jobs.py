"""Named text jobs over a folder of tables, each taking ``(spark, source_dir)``.

Every job applies one operator of this package to a whole table and returns its
result in a compact form, with digests in place of long texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm import bpe, chat, decontaminate, exact_copies, html, jaccard, language, ppm, quality, resampling, search, texts, toxicity, urls
from tripworks.operators.broadcast import bounded_broadcast

#: Which URLs of the page collection to keep: English pages of one site, and no
#: Spanish or French ones under ``.net``.
URL_RULES = (
    urls.Rule(urls.ALLOW, "com/"),
    urls.Rule(urls.BLOCK, "example.com/en/"),
    urls.Rule(urls.ALLOW, "www.example.com/en/"),
    urls.Rule(urls.BLOCK, "net/es/"),
    urls.Rule(urls.BLOCK, "net/fr/"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table.  Python workers on this machine import the library from here."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and the text."""
    name = bpe.ship_vocabulary(spark, vocabulary_path())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe.shipped_tokenizer(name)
        for batch in batches:
            sizes, coded, decoded = [], [], []
            for value in batch.column("text"):
                ids = tokenizer.encode(value.as_py() or "")
                sizes.append(len(ids))
                coded.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                decoded.append(sha256(tokenizer.decode(ids).decode("utf-8", "replace").encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    documents = table(spark, source_dir, "documents").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return documents.mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every page's URL by the allow and block rules."""
    judged = urls.with_verdicts(table(spark, source_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    documents = table(spark, source_dir, "documents")
    learned = texts.in_training("doc_id", folds=7, held_out=2)
    model = ppm.train(documents.where(learned))
    scored = ppm.with_scores(documents.select("doc_id", (~learned).alias("held_out"), "text"), model, keep_text=False)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", tokens, "base_score", "score")


def language_guesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify every document's language, learning from four fifths of them."""
    documents = table(spark, source_dir, "documents")
    learned = texts.in_training("doc_id", folds=5, held_out=0)
    model = language.train(documents.where(learned))
    found = language.predict(documents.select("doc_id", (~learned).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    found = html.with_main_text(table(spark, source_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxicity labels; texts without one are left out."""
    marks = labels.select("doc_id", "toxic").where("toxic is not null")
    return documents.select("doc_id", "text").join(bounded_broadcast(marks), "doc_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    documents = table(spark, source_dir, "documents")
    learned = texts.in_training("doc_id", folds=5, held_out=0)
    model = toxicity.train(labelled(documents.where(learned), table(spark, source_dir, "labels")))
    score = toxicity.score("text", model, documents)
    scored = documents.select("doc_id", (~learned).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_documents(table(spark, source_dir, "documents"), words=3, percent=90)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, and describe what is read back from the result."""

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column("text"), batch.column("loss_spans"), strict=True):
                turns, loss = chat.read(text.as_py()), chat.loss_text(text.as_py(), spans.as_py())
                joined = "".join(f"{role}\n{content}\n" for role, content in turns)
                found.append((len(turns), digest(joined), len(loss), digest(loss), len(text.as_py())))
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, digest_types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    digest_types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    messages = conversations.select(F.col("conv_id").cast("bigint"), "turn", "role", chat.text_part("text").alias("parts"))
    formatted = chat.format_conversations(messages).select("conv_id", "formatted.text", "formatted.loss_spans")
    kinds = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(read_back, kinds)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    judged = quality.with_quality(table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    documents = table(spark, source_dir, "documents")
    return decontaminate.contaminated(documents, table(spark, source_dir, "benchmark"))


def resampling_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that resemble the benchmark."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    target = resampling.bucket_counts(table(spark, source_dir, "benchmark"))
    gains = resampling.bucket_gains(resampling.bucket_counts(documents), target)
    scored = resampling.with_scores(documents, gains, seed=2024).drop("text")
    return resampling.draw(scored, percent=10, min_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), top=50)


def copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents with equal texts; one half is stored, the other arrives later."""
    documents = table(spark, source_dir, "documents")
    stored = texts.in_training("doc_id", folds=2, held_out=1)
    snapshot = exact_copies.write_snapshot(documents.where(stored), exact_copies.new_folder(spark))
    return exact_copies.with_new_batch(documents.where(~stored), snapshot)
