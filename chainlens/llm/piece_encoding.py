"""Exact encoding with SentencePiece merge vocabularies, by backtracking.

Merge-type encoding joins the best-scored pair of neighbours again and again.
Its result is the one sequence of pieces in which all neighbours are compatible:
merging the text of the two from scratch gives back the same two.  So it can be
read from left to right instead: one Aho-Corasick scan finds the longest piece at
every place, and each place takes it if it is compatible with the piece before,
else the next shorter one.  A place at which no piece fits is marked in a bitfield
and never tried again, which keeps the work linear.

Where no piece of the vocabulary holds a space behind another character, nothing
merges across the start of a word; words are then encoded one by one, and each
different word once per task.

Characters without a piece become the pieces of their bytes.  Texts are taken as
they are, with one space put in front (`identity` normalisation with a dummy
prefix); other models are refused.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import groupby

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import load_table
from .corpus import add_text_columns

SPACE = "▁"  # stands for a space inside pieces
REMEMBERED = 400_000  # words, and pairs of pieces, that a task keeps at hand; others are computed again
LONG_WORD = 200  # characters from which a word is not worth remembering
PROBES = (" a  b ", "ﬁ①　x\t", "Å")  # changed by every other normalisation


def read_pieces(path: str) -> tuple[dict[str, tuple[int, float]], list[int], dict[int, str]]:
    """Pieces with id and score, the ids of the 256 bytes, and the text that other ids decode to."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(model.decode(model.encode(p)) != p for p in PROBES) or model.encode("a", out_type=str)[0][0] != SPACE:
        raise ValueError(f"{path} changes texts before encoding")
    pieces, codes, others = {}, [-1] * 256, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            codes[int(piece[3:5], 16)] = i
        elif model.is_control(i) or model.is_unknown(i):
            others[i] = " ⁇ " if model.is_unknown(i) else ""
        else:
            pieces[piece] = i, model.get_score(i)
    if -1 in codes:
        raise ValueError(f"{path} has no pieces for single bytes")
    return pieces, codes, others


class PieceCoder:
    """Encodes and decodes whole texts; `vocabulary` is what `read_pieces` returns."""

    def __init__(self, vocabulary: tuple[dict[str, tuple[int, float]], list[int], dict[int, str]]) -> None:
        self.pieces, self.bytes, others = vocabulary
        self.labels: dict[int, str | int] = {i: p for p, (i, _) in self.pieces.items()} | others
        self.labels |= {i: b for b, i in enumerate(self.bytes)}
        self.scan = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}  # the next shorter piece, or character, that a piece begins with
        for piece in self.pieces:
            self.scan.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.pieces), piece[0])
        self.scan.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}  # what `compatible` found
        self.known: dict[str, tuple[str, int, str]] = {}
        longer = [p for p in self.pieces if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            self.words = re.compile("(?s).+")
        elif any("\n" in p for p in longer):
            self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merge(self, text: str) -> list[str]:
        """Join neighbours by score, the first of equal ones, until no pair is a piece."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, before: str, piece: str) -> bool:
        """Whether two pieces stay as they are when their text is merged anew; nothing is before the first."""
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return fits

    def split(self, word: str) -> list[str]:
        """The pieces of one word; a character without a piece stands for itself."""
        longest = list(word)
        for end, piece in self.scan.iter(word):  # ends ascend, so the longest piece of a place comes last
            longest[end + 1 - len(piece)] = piece
        size, pairs, shorter = len(word), self.pairs, self.shorter
        failed, any_failed = bytearray(size // 8 + 1), False
        taken: list[str] = []
        at, before, piece = 0, "", longest[0]
        while True:
            while piece:
                end = at + len(piece)
                if not (any_failed and failed[end >> 3] >> (end & 7) & 1):
                    fits = pairs.get((before, piece))
                    if self.compatible(before, piece) if fits is None else fits:
                        break
                piece = shorter[piece] if len(piece) > 1 else ""
            if piece:
                taken.append(piece)
                if end == size:
                    return taken
                at, before, piece = end, piece, longest[end]
            else:  # nothing fits here after any piece before, so take the last one back
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                last = taken.pop()
                at -= len(last)
                before = taken[-1] if taken else ""
                piece = shorter[last] if len(last) > 1 else ""

    def encode(self, text: str) -> list[int]:
        return [int(i) for w in self._words(text) for i in self._entry(w)[0].split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text of these ids, without the space put in front; a byte that is no part of a character becomes U+FFFD."""
        labels = [self.labels[i] for i in ids]
        first = next((i for i, label in enumerate(labels) if label != ""), 0)
        if labels and str(labels[first])[:1] == SPACE:
            labels[first] = labels[first][1:]
        return self._text(labels)

    def _text(self, labels: list[str | int]) -> str:
        try:
            return "".join(labels).replace(SPACE, " ")
        except TypeError:  # single bytes
            runs = groupby(labels, type)
            # Undecodable bytes come back one by one as lone surrogates.
            parts = [re.sub("[\udc80-\udcff]", "\ufffd", bytes(run).decode("utf-8", "surrogateescape")) if kind is int else "".join(run) for kind, run in runs]
            return "".join(parts).replace(SPACE, " ")

    def _words(self, text: str) -> list[str]:
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _entry(self, word: str) -> tuple[str, int, str]:
        """Ids of a word as text, their number, and what they decode to inside a text."""
        entry = self.known.get(word)
        if entry is None:
            ids: list[int] = []
            for piece in self.split(word):
                found = self.pieces.get(piece)
                if found:
                    ids.append(found[0])
                else:
                    ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            entry = ",".join(map(str, ids)), len(ids), self._text([self.labels[i] for i in ids])
            if len(word) < LONG_WORD:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                self.known[word] = entry
        return entry

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, and SHA-256 of the ids joined by commas and of the decoded text."""
        known = self.known
        entries = [known.get(w) or self._entry(w) for w in self._words(text or "")]
        ids = ",".join([e[0] for e in entries]).encode()
        decoded = "".join([e[2] for e in entries])[1:].encode()  # without the space put in front
        return sum([e[1] for e in entries]), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def add_piece_digests(documents: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256 to every row.

    A missing text counts as empty and has no ids; equal texts get equal values;
    input columns with these names are replaced.  `model` is read here and sent to
    the tasks (its size is that of the vocabulary, not of the data).
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_pieces(model))

    def prepare():
        coder = PieceCoder(shared.value)
        return lambda texts: list(zip(*map(coder.digest, texts)))

    fields = [T.StructField("n_tokens", T.LongType()), *(T.StructField(n, T.StringType()) for n in ("ids_sha256", "decoded_sha256"))]
    return add_text_columns(documents, fields, prepare, keep=keep)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again with the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return add_piece_digests(load_table(spark, tables_dir, "documents"), model, keep=["doc_id"])
