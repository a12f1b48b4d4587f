"""Byte-pair encoding and decoding through a tokenisation automaton.

The automaton reads tokens.  It starts as one state that accepts any bytes.
Each merge ``(a, b) -> ab``, in rank order, then applies one gadget to it:

* wherever ``a`` may be followed by ``b``, an arc labelled ``ab`` bridges the two;
* the state after ``a`` loses its ``b`` arc, as that pair is now always merged.

What is left accepts exactly the token sequences that byte-pair encoding makes.
The state after a token depends on that token alone, so a gadget copies a row
and a column of arcs.  Rows and columns are shared, not copied: an arc is looked
up by following the gadgets back (:meth:`Automaton.follows`).

To encode, the automaton is composed with the spelling of its labels and made
deterministic over bytes.  Those states are built when a text first reaches them;
after that, a byte costs one table look-up.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that byte-level vocabularies of this kind are trained with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ROOT = 0
_START = -1
#: The tables of a worker take about 150 MB at most: 400 bytes a byte state with its
#: transitions, and 200 bytes a word with its tokens.
_MAX_STATES = 200_000
_MAX_WORDS = 300_000
_LONGEST_KEPT_WORD = 64
_TEXTS_AT_ONCE = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """The automaton of one vocabulary, with the tables that encoding fills in."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        letters = byte_letters()
        number = {letter: byte for letter, byte in letters.items()}
        self.labels = [bytes([b]) for b in range(256)]
        self.left, self.right = list(range(256)), list(range(256))
        self.cut: dict[tuple[int, int], int] = {}
        reached = [True] * 256
        for rank, (a, b) in enumerate(merges):
            first, second, made = number[a], number[b], len(self.labels)
            number.setdefault(a + b, made)
            reached.append(reached[first] and reached[second] and self.follows(first, second))
            self.labels.append(self.labels[first] + self.labels[second])
            self.left.append(first)
            self.right.append(second)
            self.cut.setdefault((first, second), rank)
        self.ids = [0] * len(self.labels)
        for text, token in number.items():
            self.ids[token] = vocabulary[text]
        self._spell(reached)
        self.forget()

    def follows(self, first: int, second: int) -> bool:
        """Whether the automaton has an arc ``second`` after the token ``first``.

        The younger of the two got its arcs from its left or right part when it
        was made, so the question goes back to that part at that time.
        """
        if first == _START:
            return True
        time = len(self.labels)
        while True:
            cut = self.cut.get((first, second))
            if cut is not None and cut < time:
                return False
            if second >= 256 and second >= first:
                time = second - 256 + 1
                second = self.left[second]
            elif first >= 256:
                time = first - 256
                first = self.right[first]
            else:
                return True

    def _spell(self, reached: list[bool]) -> None:
        """Arrange the labels as a trie: (node, byte) -> node, node -> token."""
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        self.inner = [True]
        for token, label in enumerate(self.labels):
            if not reached[token]:
                continue
            node = _ROOT
            for byte in label:
                self.inner[node] = True
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = self.child[key]
            if self.token_at[node] < 0:
                self.token_at[node] = token

    def forget(self) -> None:
        """Drop the byte states; they are rebuilt when needed."""
        start = ((_START, _ROOT),)
        self.parts, self.last = [start], [-1]
        self.states = {start: 0}
        self.table: dict[int, int] = {}

    def _step(self, state: int, byte: int) -> int:
        """Build the transition of a byte state.

        A byte state holds, for each place where a label may have begun, the
        token before it and the trie node reached.  Exactly one label ends here.
        """
        parts, last = [], -1
        for before, node in self.parts[state]:
            reached = self.child.get(node << 8 | byte)
            if reached is None:
                continue
            token = self.token_at[reached]
            if last < 0 <= token and self.follows(before, token):
                last = token
            if self.inner[reached]:
                parts.append((before, reached))
        parts.append((last, _ROOT))
        key = tuple(parts)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = len(self.parts)
            self.parts.append(key)
            self.last.append(last)
        self.table[state << 8 | byte] = found
        return found

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word, in time linear in its length."""
        if len(self.parts) > _MAX_STATES:
            self.forget()
        table, last, state, ends = self.table, self.last, 0, []
        for byte in word:
            following = table.get(state << 8 | byte)
            state = self._step(state, byte) if following is None else following
            ends.append(last[state])
        at, ids = len(word), []
        while at:
            token = ends[at - 1]
            ids.append(self.ids[token])
            at -= len(self.labels[token])
        ids.reverse()
        return ids


class Tokenizer:
    """Encodes and decodes whole texts with a byte-level vocabulary file (JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.model = content["model"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({names})").split if names else lambda text: [text]
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}
        letters, vocabulary = byte_letters(), self.model["vocab"]
        self.arc_labels = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for text, token in vocabulary.items():
            if text not in self.special:
                self.arc_labels[token] = bytes(map(letters.__getitem__, text))
        for text, token in self.special.items():
            self.arc_labels[token] = text.encode()

    @cached_property
    def automaton(self) -> Automaton:
        """Built for the first text to encode; decoding needs the arc labels alone."""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in self.model["merges"]]
        return Automaton(self.model["vocab"], merges)

    def _word(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.automaton.encode(word.encode()))
        if len(word) <= _LONGEST_KEPT_WORD:
            if len(self.known) >= _MAX_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens in it keep their own ids."""
        ids: list[int] = []
        for piece in self.split_special(text):
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            known, make = self.known.get, self._word
            ids.extend(chain.from_iterable([known(w) or make(w) for w in self.find_words(piece)]))
        return ids

    def forget(self) -> None:
        """Free the tables that encoding has filled in; they are rebuilt when needed."""
        self.known.clear()
        if "automaton" in vars(self):
            self.automaton.forget()
        gc.collect()  # returns the memory to the system, not only to Python
        pa.default_memory_pool().release_unused()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence: its arc labels, joined."""
        return b"".join(map(self.arc_labels.__getitem__, ids))


_loaded: dict[str, Tokenizer] = {}


def shipped_tokenizer(name: str) -> Tokenizer:
    """The worker's tokenizer for a vocabulary file that Spark has shipped."""
    if name not in _loaded:
        _loaded[name] = Tokenizer(SparkFiles.get(name))
    return _loaded[name]


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; return the name to refer to it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_batches(batches: Iterator[pa.Array], tokenizer: Tokenizer) -> Iterator[pa.Array]:
    """Token ids of each text, some hundred texts at a time.

    Spark keeps a worker for later tasks of any kind, so after the last batch the
    tokenizer frees its tables.
    """
    for texts in (batch[at : at + _TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), _TEXTS_AT_ONCE)):
        parts, ends = [], [0]
        for value in texts:
            ids = tokenizer.encode(value.as_py() or "")
            parts.append(np.array(ids, np.int32))
            ends.append(ends[-1] + len(ids))
        flat = np.concatenate(parts)
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
    tokenizer.forget()


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty give no tokens.

    ``vocabulary`` is the name that :func:`ship_vocabulary` returned.
    """

    @F.arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, shipped_tokenizer(vocabulary))

    return to_ids(text.cast("string"))


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of a column of token ids; null ids give the empty text.

    Bytes that are not valid UTF-8, as after cutting a sequence, become U+FFFD.
    """

    @F.arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shipped_tokenizer(vocabulary)
        for batch in batches:
            texts = []
            for value in batch:
                ids = value.values.to_numpy(zero_copy_only=False).tolist() if value.is_valid else []
                texts.append(tokenizer.decode(ids).decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return to_text(ids)


def with_tokens(texts: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; columns of those names are replaced."""
    name = ship_vocabulary(texts.sparkSession, vocabulary_path)
    coded = texts.withColumn("token_ids", encode(F.col(text), name))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))
