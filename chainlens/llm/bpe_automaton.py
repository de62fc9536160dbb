"""Byte-pair encoding with a compiled automaton.

The merges are compiled into a deterministic automaton over tokens.  It starts
with one state per byte and an arc for every pair of bytes; each merge (a, b)
adds a gadget: a state for the joined token, which is entered like a and left
like b, and takes away the arc from a to b.  What remains are exactly the token
sequences that byte-pair encoding produces.  The gadgets are stored, not the
arcs: whether an arc is left follows from a walk back through the gadgets of
its two ends (`TokenAutomaton.arc`).

Reading a word byte by byte, a state is what the rest of the word can depend
on: which suffixes of the input may still grow into a token, and the last token
before each.  Transitions between these states are determined once and then
read from a table.  Every state names the last token of what was read, so the
encoding follows from the word's states, from the end back.  Decoding emits the
bytes on the arcs of the given ids.

Texts are split into words as the tokenizer does, special tokens first, and
every different word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import re

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import load_table
from .corpus import add_text_columns
from .tokens import SPLIT, read_vocabulary, tokenizer_file

REMEMBERED = 400_000  # words and transitions a task keeps at hand; others are determined again


class TokenAutomaton:
    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int]]) -> None:
        self.tokens = tokens
        self.label = {i: t for t, i in tokens.items()}
        self.born: dict[int, int] = {i: 0 for i in tokens.values()}  # number of the merge that made a token
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}  # arc: number of the merge that took it away
        for number, (a, b) in enumerate(merges, 1):
            joined = tokens[self.label[a] + self.label[b]]
            self.removed.setdefault((a, b), number)
            if joined not in self.left:
                self.born[joined], self.left[joined], self.right[joined] = number, a, b
        # Every beginning of a token, with the token that ends there, if any.
        self.grown = dict.fromkeys((t[:n] for t in tokens for n in range(1, len(t) + 1)), -1) | tokens
        self._reset()

    def _reset(self) -> None:
        # A state: the input that may still grow into a token, and where in it tokens may start, each after which token.
        self.states: list[tuple[bytes, tuple[tuple[int, int | None], ...]]] = [(b"", ((0, None),))]
        self.numbers = {self.states[0]: 0}
        self.last: list[int] = [-1]
        self.table: dict[int, int] = {}

    def arc(self, a: int | None, b: int) -> bool:
        """Whether token b may follow token a (None: the start of a word)."""
        if a is None:
            return True
        # Entering b is entering its left part at the time b was made, leaving a is leaving its right part.
        # A merge that made b itself came first to the pair further left, so it counts as earlier.
        before = float("inf")
        while True:
            if self.removed.get((a, b), before) < before:
                return False
            if not self.born[a] and not self.born[b]:
                return True
            if self.born[b] >= self.born[a]:
                before, b = self.born[b] + 0.5, self.left[b]
            else:
                before, a = self.born[a], self.right[a]

    def _step(self, state: int, byte: int) -> int:
        """Determine one transition and enter it in the table."""
        read, starts = self.states[state]
        read += bytes((byte,))
        token, open_ = None, []
        for start in starts:  # the longest token that may follow the token before it is the one
            grown = self.grown.get(read[start[0] :])
            if grown is not None:
                open_.append(start)
                if token is None and grown >= 0 and self.arc(start[1], grown):
                    token = grown
        first = open_[0][0] if open_ else len(read)
        open_.append((len(read), token))
        after = read[first:], tuple([(at - first, before) for at, before in open_]) if first else tuple(open_)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.last.append(token)
        self.table[state << 8 | byte] = number
        return number

    def encode_word(self, word: bytes) -> list[int]:
        if len(self.table) > REMEMBERED:
            self._reset()
        state, path, table = 0, [], self.table
        for byte in word:
            following = table.get(state << 8 | byte)
            state = self._step(state, byte) if following is None else following
            path.append(self.last[state])
        ids, at = [], len(word)
        while at:
            ids.append(path[at - 1])
            at -= len(self.label[path[at - 1]])
        return ids[::-1]


class Coder:
    """Encodes and decodes whole texts with the automaton of a vocabulary file."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int]], special: dict[str, int]) -> None:
        self.automaton = TokenAutomaton(tokens, merges)
        self.special = special
        self.labels = self.automaton.label | {i: t.encode() for t, i in special.items()}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = regex.compile(SPLIT)
        self.known: dict[str, tuple[str, int, bytes]] = {}  # word: its ids as text, their number, their labels

    def _word(self, word: str) -> tuple[str, int, bytes]:
        ids = [self.special[word]] if word in self.special else self.automaton.encode_word(word.encode("utf-8", "replace"))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        entry = self.known[word] = ",".join(map(str, ids)), len(ids), self.decode(ids)
        return entry

    def split(self, text: str) -> list[str]:
        if self.apart is None or not self.apart.search(text):
            return self.words.findall(text)
        parts = self.apart.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words.findall(part))]

    def encode(self, text: str) -> list[int]:
        return [int(i) for w in self.split(text) for i in self._word(w)[0].split(",")]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(self.labels[i] for i in ids)

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, and SHA-256 of the ids joined by commas and of the decoded text."""
        known = self.known
        entries = [known.get(w) or self._word(w) for w in self.split(text or "")]
        ids = ",".join([e[0] for e in entries]).encode()
        decoded = b"".join([e[2] for e in entries])
        return sum([e[1] for e in entries]), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def add_token_digests(documents: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256; a missing text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def prepare():
        coder = Coder(*shared.value)
        return lambda texts: list(zip(*map(coder.digest, texts)))

    fields = [T.StructField("n_tokens", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("ids_sha256", "decoded_sha256"))]
    return add_text_columns(documents, fields, prepare, keep=keep)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return add_token_digests(load_table(spark, tables_dir, "documents"), tokenizer_file(), keep=["doc_id"])
