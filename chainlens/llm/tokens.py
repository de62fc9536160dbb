"""Documents as token ids, cut into pieces that fit a sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # words of byte-level BPE
LONG_SPACE = 100_000  # white space from here on exceeds what the tokenizer's pattern can track back over
END = 0  # id that closes every document


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[int, int]], dict[str, int]]:
    """Token bytes with their ids, the merges as id pairs in order, and the special tokens."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    names = {k: v for k, v in data["model"]["vocab"].items() if k not in special}
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in data["model"]["merges"]]
    return {bytes(letters[c] for c in k): v for k, v in names.items()}, [(names[a], names[b]) for a, b in merges], special


def id_type(path: str) -> np.dtype:
    """The little-endian type that holds every id of a vocabulary."""
    tokens, _, special = read_vocabulary(path)
    return np.dtype("<u2" if max([*tokens.values(), *special.values()]) < 1 << 16 else "<u4")


class TextEncoder:
    """Encodes whole texts with the ids of a byte-level vocabulary file, special tokens included.

    Long white space is one word, up to the last character if text follows; it is cut
    out by that rule and encoded with the merges, so the ids are those of the library.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[int, int]], special: dict[str, int]) -> None:
        self.coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special)
        self.tokens, self.merges, self.special = tokens, merges, tuple(special)
        self.long = regex.compile(r"\s{%d,}" % LONG_SPACE)

    @cached_property
    def automaton(self):
        from .bpe_automaton import TokenAutomaton  # needs this module itself

        return TokenAutomaton(self.tokens, self.merges)

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_SPACE or not self.long.search(text):
            return self.coder.encode_to_numpy(text, allowed_special="all")
        parts, done = [], 0
        for space in self.long.finditer(text):
            follows = space.end() < len(text) and not text.startswith(self.special, space.end())
            parts.append(self.coder.encode_to_numpy(text[done : space.start()], allowed_special="all"))
            done = space.end() - follows
            parts.append(self.automaton.encode_word(text[space.start() : done].encode()))
        parts.append(self.coder.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate([np.asarray(p, np.uint32) for p in parts])


def token_pieces(documents: DataFrame, path: str, width: int, *, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and the closing END, in pieces of at most `width`.

    Returns doc_id, piece (from 0), start (ids before the piece), length and
    ids_crc32, and with `with_ids` the ids as binary of `id_type`, compressed with
    Zstandard.  A document that is too long is
    cut into full pieces behind a first one that may be shorter, so no id is
    lost.  A missing text counts as empty and is END alone.  Repeated rows give
    repeated pieces.
    """
    stored = id_type(path)
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextEncoder(*vocabulary.value)
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows: list[tuple] = []
                part = batch.slice(first, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(coder.encode(text or ""), END).astype("<u4")
                    cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)] if len(ids) > width else [0, len(ids)]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        piece = ids[a:b]
                        rows.append((doc, n, a, b - a, zlib.crc32(piece), packer.compress(piece.astype(stored)) if with_ids else None))
                columns = list(zip(*rows))
                kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)
