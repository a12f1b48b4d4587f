"""Join documents whose sets of word shingles are similar (Jaccard).

**Grouping.**  Two sets of similarity ``t`` differ in at most ``d`` shingles.  Order
all shingles by hash and cut that order into more than ``d`` ranges: at least one
range then holds the same shingles in both sets.  So documents are grouped by what
a range holds, and similar ones always meet.  Some more ranges are cut, so that those
with the fewest rare shingles can be left out: sharing a common passage does not bring
two documents together.

**Joining.**  Within a group, rare shingles come first.  Of the shingles that a set
must share with a partner, at least ``l`` lie in its prefix of length
``size - needed + l``.  Each document's prefix starts at ``l = 1``.  While checking
its candidates would cost more than reading on, the prefix grows, and candidates
need correspondingly more shared shingles before they are verified.

**Large groups** are dealt into blocks of bounded size, each joined on its own.  All
blocks of a group also hold the same few pivots, so near copies in different blocks
end up in one component.  What is left are the ranges whose documents are still in
different components: there, the largest component is compared with the others, but
not with itself.  So a group of near copies costs time in proportion to its size.

Equal sets are one node from the start.  Shingles and sets are known by 64-bit
hashes.  No step lists all pairs of a group: it returns links that keep the group
together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm import texts
from tripworks.llm.components import components, smallest_reached
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.session import ensure_checkpoint_dir

#: Sizes up to this factor apart share one way of cutting the order.
_CLASS_RATIO = 1.3
#: Ranges cut beyond those that similar sets can differ in, as a share of these.
_SPARE_RANGES = 0.2
#: A shingle is common if this share of all documents have it, and at least so many.
#: That only steers the grouping: common shingles do not count as a reason to compare.
_COMMON_SHARE, _COMMON = 2e-4, 3
#: Shingles or keys that a task holds before it passes them on.
_HELD = 1 << 20
#: Bits of a range's key.  The others are zero, so that keys take less room on disk.
_KEY_BITS = 48
#: Documents of a group that one task compares with each other, and how many of the
#: group's documents (one in so many of a block) stand in all of its blocks.
BLOCK_DOCUMENTS, BLOCK_PER_PIVOT = 2000, 10
#: Nodes up to this size together are broadcast to their texts, and the most that a node
#: takes without its list of blocks.
MAX_BROADCAST_BYTES, _NODE_BYTES = 128 << 20, 80

_EMPTY = 0


def shingle_sets(block: texts.Block, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's shingles.

    A text with fewer words is one shingle, and one without words has none.
    """
    lowered = texts.lower(block.data)
    found = texts.words(lowered, block.offsets)
    hashes = texts.word_hashes(lowered, found)
    runs = hashes[: max(0, len(hashes) - words + 1)]
    for step in range(1, words):
        runs = texts.mix(runs) + hashes[step : step + len(runs)]
    runs = texts.mix(runs)
    for start, stop in zip(found.offsets, found.offsets[1:], strict=False):
        if stop - start >= words:
            yield np.unique(runs[start : stop - words + 1])
        elif stop > start:
            whole = np.array([stop - start], np.uint64)
            for value in hashes[start:stop]:
                whole = texts.mix(whole + value)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    """A signed 64-bit identity of a set; 0 is the empty set."""
    if not len(shingles):
        return _EMPTY
    places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    value = texts.mix(np.add.reduce(texts.mix(shingles ^ places), keepdims=True))
    return int(value.view(np.int64)[0]) or 1


def _size_class(size: int) -> int:
    return int(np.log(size) / np.log(_CLASS_RATIO))


def _classes(size: int, percent: int) -> range:
    """The size classes in which a set can be the smaller or equal one of two similar sets."""
    return range(_size_class(size), _size_class(size * 100 // percent) + 1)


def _ranges(size_class: int, percent: int) -> tuple[int, int]:
    """In how many ranges sets of a size class are cut, and how many are to spare.

    Similar sets hold the same in at least ``spare + 1`` of the ranges.
    """
    largest = int(np.ceil(_CLASS_RATIO ** (size_class + 1)))
    needed = 2 * largest * (100 - percent) // (100 + percent) + 1
    spare = int(needed * _SPARE_RANGES)
    return needed + spare, spare


def _key_count(size: int, percent: int) -> int:
    """About how many keys a set of this size has."""
    return sum(count - spare for count, spare in (_ranges(c, percent) for c in _classes(size, percent)))


def range_keys(shingles: np.ndarray, percent: int, common: texts.HashTable | None = None) -> np.ndarray:
    """Hashes of what the ranges of a set hold; similar sets have one in common.

    The ranges with the fewest rare shingles are left out, as many as there are to
    spare, so each set asks for as many shared shingles at once as it can.
    A set is cut the way of its own size class, and the way of the larger ones in
    which it can have partners.
    """
    size = len(shingles)
    keys = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(shingles))])
    is_rare = np.ones(size, bool) if common is None else common.find(shingles) < 0
    rare = np.concatenate([[0], np.cumsum(is_rare)])
    for size_class in _classes(size, percent):
        count, spare = _ranges(size_class, percent)
        bounds = (np.arange(1, count) * (2.0**64 / count)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, bounds), [size]])
        held = np.diff(rare[cuts]) * (size + 1) + np.diff(cuts)
        full = held >= np.partition(held, spare)[spare]
        place = texts.mix(np.flatnonzero(full).astype(np.uint64) + np.uint64(size_class << 40))
        keys.append(texts.mix((sums[cuts[1:]] - sums[cuts[:-1]])[full] + place))
    return np.concatenate(keys)


def _distinct_sets(batches: Iterator[pa.RecordBatch], words: int, count: Callable[[np.ndarray], int]) -> Iterator[dict[int, np.ndarray]]:
    """The different sets of a task's texts by node, some at a time.

    A portion ends once ``count``, summed over its sets, exceeds what a task holds.
    """
    portion, held = {}, 0
    for batch in batches:
        for block in texts.blocks(batch.column(0)):
            for shingles in shingle_sets(block, words):
                node = _node(shingles)
                if node != _EMPTY and node not in portion:
                    portion[node] = shingles
                    held += count(shingles)
            if held >= _HELD:
                yield portion
                portion, held = {}, 0
    if portion:
        yield portion


def _common_shingles(documents: DataFrame, text: str, words: int) -> np.ndarray:
    """Shingles that many documents share, counted over all documents.

    Each task passes on only those that it meets repeatedly, as a common one is.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _distinct_sets(batches, words, len):
            met = np.sort(np.concatenate(list(portion.values())))
            again, counts = np.unique(met[1:][met[1:] == met[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(counts + 1)], ["shingle", "n"])

    counts = documents.select(texts.utf8(text)).mapInArrow(emit, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(_COMMON, _COMMON_SHARE * documents.count())
    found = counts.where(F.col("n") >= least).select("shingle").toArrow()
    return found.column(0).to_numpy().view(np.uint64) if len(found) else np.zeros(0, np.uint64)


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _KEY_BITS)).view(np.int64)


def _candidate_links(documents: DataFrame, text: str, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Links (``node``, ``hub``) that bring all possibly similar sets together.

    The sets that a task holds and that share keys are first linked to the smallest of
    them, which then stands for all their keys.  So a key reaches the shuffle once,
    however many of these have it, and a group of copies is one node there.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = texts.HashTable(common.value)
        for portion in _distinct_sets(batches, words, lambda shingles: _key_count(len(shingles), percent)):
            keys = [range_keys(shingles, percent, table) for shingles in portion.values()]
            node = np.repeat(np.fromiter(portion, np.int64, len(portion)), [len(k) for k in keys])
            key = _short(np.concatenate(keys))
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            first = np.append(True, key[1:] != key[:-1])
            hub = node[first][np.cumsum(first) - 1]
            inner = smallest_reached(np.stack([node[~first], hub[~first]]))
            key, least = key[first], node[first]
            if inner.size:  # its nodes are in order
                at = np.minimum(np.searchsorted(inner[0], least), inner.shape[1] - 1)
                least = np.where(inner[0][at] == least, inner[1][at], least)
                own = _short(texts.mix(inner[0].view(np.uint64) ^ texts.mix(inner[1].view(np.uint64))))
                key, least = np.concatenate([key, own, own]), np.concatenate([least, *inner])
            order = np.argsort(least)  # equal nodes in a row take little room
            yield pa.RecordBatch.from_arrays([pa.array(key[order]), pa.array(least[order])], ["key", "node"])

    rows = documents.select(texts.utf8(text)).mapInArrow(emit, "key bigint, node bigint")
    return rows.select("node", F.min("node").over(Window.partitionBy("key")).alias("hub")).where("node != hub")


class _Group:
    """Sets that may be similar, indexed by shingle."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        token = rank[token]
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        by_token = np.lexsort((owner, token))
        self.owners = owner[by_token]
        self.starts = np.searchsorted(token[by_token], np.arange(len(counts) + 1))
        by_owner = np.lexsort((token, owner))
        self.tokens = np.split(token[by_owner], np.cumsum(self.sizes)[:-1])

    def partners(self, number: int, eligible: np.ndarray) -> np.ndarray:
        """The eligible sets that are similar to one set."""
        tokens, size = self.tokens[number], int(self.sizes[number])
        needed = -(-size * self.percent // 100)
        fits = eligible & (self.sizes * 100 >= size * self.percent) & (self.sizes * self.percent <= size * 100)
        shared = np.zeros(len(self.sizes), np.int64)
        read, level = 0, 1
        while True:
            stop = min(size, size - needed + level)
            spans = [self.owners[self.starts[t] : self.starts[t + 1]] for t in tokens[read:stop]]
            if spans:
                shared += np.bincount(np.concatenate(spans), minlength=len(shared))
            read = stop
            candidates = np.flatnonzero(fits & (shared >= level))
            if not len(candidates) or read == size:
                break
            ahead = tokens[read : read + level]
            reading = (self.starts[ahead + 1] - self.starts[ahead]).sum()
            if len(candidates) * (size - read) <= reading:
                rest = tokens[read:]
                for other in candidates:
                    shared[other] += np.isin(rest, self.tokens[other], assume_unique=True).sum()
                break
            level = min(2 * level, needed)
        union = size + self.sizes[candidates] - shared[candidates]
        return candidates[100 * shared[candidates] >= self.percent * union]


def link_group(nodes: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join exactly those sets of a group which similar pairs connect.

    With two different ``parts``, only pairs across them are compared.
    """
    group = _Group(sets, percent)
    root = np.arange(len(nodes))
    across = parts.min() != parts.max()
    earlier = np.zeros(len(nodes), bool)
    for number in range(len(nodes)):
        eligible = earlier & (parts != parts[number]) if across else earlier
        found = group.partners(number, eligible)
        if len(found):
            joined = np.unique(root[found])
            root[np.isin(root, joined)] = joined[0]
            root[number] = joined[0]
        earlier[number] = True
    return [(int(nodes[i]), int(nodes[r])) for i, r in enumerate(root) if i != r]


def _verified_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar sets, from the texts of each group.

    Texts are dealt rather than their shingles, which take more room.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, int]] = []
        current = None

        def close() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                nodes, sets, parts = zip(*held, strict=True)
                links = link_group(np.array(nodes), list(sets), np.array(parts), percent)
                if links:
                    low, high = zip(*links, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["node", "hub"])
            held.clear()

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in _MEMBER_COLUMNS]
            sets = (s for block in texts.blocks(batch.column("text")) for s in shingle_sets(block, words))
            for *key, part, node, shingles in zip(*columns, sets, strict=True):
                if key != current:
                    yield from close()
                    current = key
                held.append((node, shingles, part))
        yield from close()

    dealt = members.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return dealt.select(*_MEMBER_COLUMNS, "text").mapInArrow(compare, "node bigint, hub bigint")


_MEMBER_COLUMNS = ("component", "low", "high", "part", "node")


def similar_documents(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents linked by a similarity of ``percent`` / 100 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Null, empty and wordless texts have no shingles and link with
    nothing.  Rows with a null id are left out; a repeated id is one row, with all
    of its texts' links, and the largest of their sizes.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id is not null")

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [(len(s), _node(s)) for block in texts.blocks(batch) for s in shingle_sets(block, words)]
            sizes, nodes = zip(*sets, strict=True) if sets else ((), ())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["size", "node"])

    described = F.arrow_udf(describe, "struct<size:bigint,node:bigint>")(texts.utf8("text"))
    sets = source.select("doc_id", described.alias("set")).select("doc_id", "set.size", "set.node").checkpoint()
    lowest = sets.where(F.col("node") != _EMPTY).groupBy("node").agg(F.min("doc_id").alias("lowest"))

    common = spark.sparkContext.broadcast(_common_shingles(source, "text", words))
    near = _with_hubs(components(_candidate_links(source, "text", words, percent, common)))
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    grouped = near.join(sizes, "component").join(lowest, "node").checkpoint()
    links = _verified_links(_members(source, _in_blocks(grouped)), words, percent)
    linked = components(links)

    large = grouped.where(F.col("size") > BLOCK_DOCUMENTS).select("node", "lowest")
    if not large.isEmpty():
        labelled = large.join(_with_hubs(linked), "node", "left").withColumn("label", F.coalesce("component", "node"))
        labelled = labelled.drop("component").checkpoint()
        unsettled = _across_labels(labelled, _open_links(source, labelled, words, percent, common)).checkpoint()
        found = _verified_links(_members(source, unsettled), words, percent)
        linked = components(linked.toDF("node", "hub").union(found))

    of_node = lowest.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_component = of_node.groupBy("component").agg(F.min("lowest").alias("component_id"))
    of_node = of_node.join(of_component, "component").select("node", "component_id")
    rows = sets.join(of_node, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.groupBy("doc_id").agg(F.max("size").alias("n_shingles"), F.min("component_id").alias("component_id"))


def _with_hubs(found: DataFrame) -> DataFrame:
    """Components with a row for the node that each is named after."""
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())


def _with_texts(source: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with the text of the document ``lowest``.  Few nodes are broadcast, so that no text is shuffled."""
    width = F.lit(_NODE_BYTES) + (F.size("blocks") * 8 if "blocks" in nodes.columns else 0)
    size = nodes.agg(F.sum(width)).first()[0] or 0
    nodes = nodes.withColumnRenamed("lowest", "doc_id")
    return source.join(F.broadcast(nodes) if size <= MAX_BROADCAST_BYTES else nodes, "doc_id")


def _members(source: DataFrame, dealt: DataFrame) -> DataFrame:
    """Dealt nodes, each with the text of the document ``lowest``, once per block in ``blocks``."""
    rows = _with_texts(source, dealt)
    rows = rows.select("component", "node", "part", texts.utf8("text").alias("text"), F.explode("blocks").alias("other"))
    return rows.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})


def _in_blocks(grouped: DataFrame) -> DataFrame:
    """Deal each group into blocks, with its pivots in all of them."""
    count = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
    is_pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("size")) * BLOCK_PER_PIVOT < BLOCK_DOCUMENTS
    own = F.pmod(F.xxhash64("node"), count).cast("int")
    blocks = F.when(is_pivot, F.sequence(F.lit(0), count - 1)).otherwise(F.array(own))
    return grouped.select("component", "node", "lowest", F.explode(blocks).alias("part")).withColumn("blocks", F.array("part"))


def _open_links(source: DataFrame, labelled: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Links between nodes that hold the same in a range, where labels still differ."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = texts.HashTable(common.value)
        for batch in batches:
            row = 0
            for block in texts.blocks(batch.column("text")):
                keys = [range_keys(s, percent, table) if len(s) else s for s in shingle_sets(block, words)]
                of_row = np.repeat(np.arange(row, row + len(keys)), [len(k) for k in keys])
                row += len(keys)
                columns = [batch.column(name).take(pa.array(of_row)) for name in ("node", "label")]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *columns], ["key", "node", "label"])

    rows = _with_texts(source, labelled).select(texts.utf8("text").alias("text"), "node", "label")
    keyed = rows.mapInArrow(emit, "key bigint, node bigint, label bigint")
    mixed = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.min("label").alias("least"), F.max("label").alias("most"))
    mixed = mixed.where("least != most").select("key", "hub").checkpoint()
    return keyed.join(bounded_broadcast(mixed), "key").select("node", "hub")


def _across_labels(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Deal linked nodes so that all pairs with different labels meet.

    The nodes of a group's most frequent label meet all others, but not each other.
    """
    grouped = _with_hubs(components(links)).join(labelled, "node")
    counts = grouped.groupBy("component", "label").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("component").agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("size"))
    grouped = grouped.join(sizes, "component")
    top = F.ceil(F.col("top.n") / BLOCK_DOCUMENTS).cast("int")
    rest = F.ceil((F.col("size") - F.col("top.n")) / BLOCK_DOCUMENTS).cast("int")
    in_top, spread = F.col("label") == F.col("top.label"), F.xxhash64("node")
    part = F.when(in_top, F.pmod(spread, top)).otherwise(top + F.pmod(spread, F.greatest(rest, F.lit(1)))).cast("int")
    blocks = F.sequence(F.when(in_top, top).otherwise(0), top + rest - 1)
    return grouped.select("component", "node", "lowest", part.alias("part"), blocks.alias("blocks"))
