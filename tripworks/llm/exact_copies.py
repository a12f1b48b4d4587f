"""Exact copies: documents whose texts differ in white space alone.

Documents arrive in batches.  A batch that was dealt with is stored as a snapshot,
which never changes: its distinct texts in buckets, and for each bucket a static
filter of the texts' keys.  A new batch is first grouped by itself.  The keys of its
distinct texts are then screened by the filters.  What passes is joined to the exact
buckets, where the texts are compared byte by byte.  All other texts are new, and
never moved.
"""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.llm import fuse
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.session import ensure_checkpoint_dir, shared_dir

#: Distinct texts per bucket, on average; a filter of them takes about 150 kB.
BUCKET_TEXTS = 1 << 17
#: A text with more than this share of all documents counts as frequent.  There are
#: at most as many frequent texts as the share goes into one, so they are broadcast.
FREQUENT_SHARE = 1e-4


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _signed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Id, normalised text, and its SHA-256 of each document."""
    found = documents.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text"))
    return found.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"))


def _key() -> Column:
    return F.xxhash64("text_sha256").alias("key")


class Snapshot(NamedTuple):
    """A stored batch.

    ``members`` holds every document, ``classes`` the smallest id and the size of
    each group of equal texts, ``texts`` the text of each, and ``filters`` one row
    per bucket.
    """

    members: DataFrame
    classes: DataFrame
    texts: DataFrame
    filters: DataFrame
    buckets: int


def _classes(members: DataFrame) -> DataFrame:
    return members.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def write_snapshot(documents: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> Snapshot:
    """Store a first batch in a new folder, with its filters."""
    spark = documents.sparkSession
    signed = _signed(documents, doc_id, text)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    members = stored("members", signed.select("doc_id", "text_sha256"))
    classes = stored("classes", _classes(members))
    buckets = classes.count() // BUCKET_TEXTS + 1
    contents = stored("texts", signed.dropDuplicates(["text_sha256"]).select(_key(), "text_sha256", "text"))

    def build(table: pa.Table) -> pa.Table:
        built = fuse.build(table.column("key").to_numpy().view(np.uint64))
        row = {"bucket": [table.column("bucket")[0].as_py()]} | {name: [value] for name, value in built._asdict().items()}
        return pa.table(row)

    keys = classes.select(_key()).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    filters = keys.groupBy("bucket").applyInArrow(build, "bucket bigint, seed bigint, segment bigint, segments bigint, table binary")
    return Snapshot(members, classes, contents, stored("filters", filters), buckets)


def screen(keys: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Those rows of ``key`` that the filters of a snapshot let pass."""

    def passing(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return left.select(["key"]).slice(0, 0)
        built = right.select(list(fuse.FuseFilter._fields)).to_pylist()[0]
        held = fuse.holds(fuse.FuseFilter(**built), left.column("key").to_numpy().view(np.uint64))
        return left.select(["key"]).filter(pa.array(held))

    dealt = keys.select("key", F.pmod("key", F.lit(snapshot.buckets)).alias("bucket")).groupBy("bucket")
    return dealt.cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(passing, "key bigint")


def _known(signed: DataFrame, classes: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The SHA-256 of each text of a new batch that a snapshot holds byte for byte."""
    passed = bounded_broadcast(screen(classes.select(_key()), snapshot).checkpoint())
    new = signed.select(_key(), "text").join(passed, "key", "left_semi").dropDuplicates(["key", "text"])
    old = snapshot.texts.join(passed, "key", "left_semi").withColumnRenamed("text", "old_text")
    return new.join(old, "key").where(F.col("text") == F.col("old_text")).select("text_sha256")


def _with_classes(members: DataFrame, classes: DataFrame, documents: int) -> DataFrame:
    """Give each document its group; the frequent groups are not joined by key."""
    is_frequent = F.col("group_size") > max(documents * FREQUENT_SHARE, 1)
    frequent = F.broadcast(classes.where(is_frequent))
    often = members.join(frequent, "text_sha256")
    rest = members.join(frequent, "text_sha256", "left_anti").join(classes.where(~is_frequent), "text_sha256")
    return often.unionByName(rest)


def with_new_batch(documents: DataFrame, snapshot: Snapshot, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts among a snapshot's documents and a new batch.

    One row per document of both: ``doc_id``, ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Null texts are empty, and
    equal each other.  Documents without an id are kept only if no other of their
    group has one, and then all of them; repeated rows share their fate.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    signed = _signed(documents, doc_id, text)
    members = signed.select("doc_id", "text_sha256").checkpoint()
    classes = _classes(members).checkpoint()
    known = _known(signed, classes, snapshot).withColumn("is_known", F.lit(True)).checkpoint()
    marked = classes.join(bounded_broadcast(known), "text_sha256", "left")
    again = marked.where("is_known").select("text_sha256", F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    older = snapshot.classes.join(bounded_broadcast(again), "text_sha256", "left").select(
        "text_sha256",
        F.least("keep_id", "new_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    merged = older.unionByName(marked.where("is_known is null").drop("is_known")).checkpoint()
    everyone = snapshot.members.unionByName(members)
    found = _with_classes(everyone, merged, everyone.count())
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def new_folder(spark: SparkSession) -> str:
    """A folder for one snapshot in the shared folder."""
    return f"{shared_dir(spark)}/exact-copies-{uuid4().hex}"
