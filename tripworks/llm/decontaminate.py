"""Find benchmark items that documents contain, allowing for small edits.

An item may occur with ``errors`` edits (a share of its length).  Cut into
``errors + 1`` pieces, at least one piece then stands in the text unchanged.  One
automaton finds all pieces of all items in a single pass over a text; around each
hit, Myers' bit-parallel algorithm measures the edit distance of the whole item.
Short items must occur unchanged, as whole words.  Case and white space are levelled
in both texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.session import ensure_checkpoint_dir

ERROR_RATE = 0.08
#: Items shorter than this match without edits only.
MIN_ITEM_CHARS = 40
#: Items with fewer words occur by chance.  They match a document that says nothing else.
MIN_ITEM_WORDS = 4
#: Item text that is broadcast at once, 130 MB in a worker.  Larger test sets are
#: matched in blocks, one after the other.
BLOCK_CHARS = 2_000_000


def level(text: str | None) -> str:
    """Lower case, with white space as single spaces."""
    return " ".join((text or "").lower().split())


def distance(item: str, text: str, most: int, masks: dict[str, int] | None = None) -> int | None:
    """The fewest edits that turn some part of ``text`` into ``item``.

    None if that takes more than ``most``.  One column of the edit table is held
    in the bits of two integers, so a character costs a few operations.
    """
    if masks is None:
        masks = letter_masks(item)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, errors = full, 0, len(item)
    best = errors
    for letter in text:
        same = masks.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        plus = down | ~(diagonal | up)
        minus = up & diagonal
        if plus & top:
            errors += 1
        elif minus & top:
            errors -= 1
            best = min(best, errors)
        plus, minus = plus << 1, minus << 1
        up = (minus | ~(diagonal | plus)) & full
        down = plus & diagonal & full
    return best if best <= most else None


def letter_masks(item: str) -> dict[str, int]:
    """For each letter, the bits of the places where the item has it."""
    masks: dict[str, int] = {}
    for at, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << at
    return masks


def _is_whole(text: str, start: int, stop: int) -> bool:
    """Whether a stretch begins and ends at the edge of a word."""
    before, after = text[max(start - 1, 0) : start + 1], text[stop - 1 : stop + 1]
    return not (start and before.isalnum()) and not (stop < len(text) and after.isalnum())


class Matcher:
    """Finds the items of a test set in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE) -> None:
        self.items = []
        self.whole: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = level(text)
            if len(item.split()) < MIN_ITEM_WORDS and len(item) < MIN_ITEM_CHARS:
                if item:
                    self.whole.setdefault(item, []).append(item_id)
                continue
            errors = int(len(item) * error_rate) if len(item) >= MIN_ITEM_CHARS else 0
            cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:stop], []).append((len(self.items), stop))
            self.items.append((item_id, item, errors, letter_masks(item)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of each item in a text, once, with the fewest edits seen."""
        text = level(text)
        found: dict[int, int] = dict.fromkeys(self.whole.get(text, ()), 0)
        if not len(self.automaton):
            return sorted(found.items())
        tried: set[tuple[int, int]] = set()
        for last, places in self.automaton.iter(text):
            for number, stop in places:
                item_id, item, errors, masks = self.items[number]
                start = last + 1 - stop
                if found.get(item_id) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item, max(start, 0)) and start >= 0:
                    if len(item) >= MIN_ITEM_CHARS or _is_whole(text, start, start + len(item)):
                        found[item_id] = 0
                    continue
                if not errors:
                    continue
                near = text[max(0, start - errors) : start + len(item) + errors]
                edits = distance(item, near, errors, masks)
                if edits is not None:
                    found[item_id] = min(edits, found.get(item_id, edits))
        return sorted(found.items())


def _item_blocks(items: DataFrame, item_id: str, item: str) -> tuple[int, Iterator[Broadcast]]:
    """The number of blocks of a test set, and the blocks, broadcast as they are asked for."""
    wanted = items.select(F.col(item_id).cast("long").alias("id"), F.col(item).cast("string").alias("text"))
    wanted = wanted.where("id is not null and text is not null").distinct()
    size = -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1

    def blocks() -> Iterator[Broadcast]:
        for block in range(size):
            rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(size)) == block)
            yield items.sparkSession.sparkContext.broadcast([(row.id, row.text) for row in rows.toLocalIterator()])

    return size, blocks()


def matches(text: Column, shipped: Broadcast) -> Column:
    """The items of a block that a text contains: ``array<struct<item_id,errors>>``, by item."""

    @F.arrow_udf("array<struct<item_id:bigint,errors:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shipped.value)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))
        for batch in batches:
            found = (matcher.find(value.as_py()) for value in batch)
            yield pa.array([[{"item_id": i, "errors": e} for i, e in pairs] for pairs in found], kind)

    return find(text.cast("string"))


def contaminated(
    documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text"
) -> DataFrame:
    """One row per document and item it contains: ``doc_id``, ``item_id``, ``errors``.

    Null and empty texts and items match nothing.  Items with the same id are one.
    """
    size, blocks = _item_blocks(items, item_id, item)
    result = None
    for shipped in blocks:
        found = documents.select(F.col(doc_id).alias("doc_id"), F.explode(matches(F.col(text), shipped)).alias("match"))
        found = found.select("doc_id", "match.item_id", "match.errors")
        if size > 1:
            ensure_checkpoint_dir(documents.sparkSession)
            found = found.checkpoint()
            shipped.destroy()
        result = result.unionByName(found) if result else found
    return result


def keep_clean(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """Only the documents that contain no item, with their columns as they are."""
    size, blocks = _item_blocks(items, item_id, item)
    for shipped in blocks:
        documents = documents.where(F.size(matches(F.col(text), shipped)) == 0)
        if size > 1:
            ensure_checkpoint_dir(documents.sparkSession)
            documents = documents.checkpoint()
            shipped.destroy()
    return documents
