"""Piece encoding against the library that the vocabulary was made for."""

import hashlib
import os
import random

import pytest
import sentencepiece

from chainlens.llm import piece_encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "▁x ▁", "a\n\n b\r\n\x00", "<s></s><unk><0x0A>", "😀é́", "ﬁ①　", "-" * 41, "=" * 17 + "a", " " * 50 + "x", "ab" * 2000]


@pytest.fixture(scope="module")
def coder():
    return piece_encoding.PieceCoder(piece_encoding.read_pieces(PATH))


def texts(number: int) -> list[str]:
    """Made-up texts of whole pieces, common endings and signs from several scripts."""
    rnd = random.Random(7)
    pieces = [p.replace("▁", " ") for p in piece_encoding.read_pieces(PATH)[0]]
    alphabets = [pieces, "ab \n", ["ing", "er", "the", "in", "th", "s", "re", "ent", "a", "n"], [chr(c) for c in range(32, 9000, 41)], " ▁a-"]
    return ["".join(rnd.choices(rnd.choice(alphabets), k=rnd.randrange(25))) for _ in range(number)]


def test_ids_and_texts_equal_the_library(coder):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    for text in ODD + texts(4000):
        ids = library.encode(text)
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_the_library_does(coder):
    library, rnd = sentencepiece.SentencePieceProcessor(model_file=PATH), random.Random(2)
    for _ in range(3000):
        ids = [rnd.choice([rnd.randrange(262), rnd.randrange(32000)]) for _ in range(rnd.randrange(9))]
        assert coder.decode(ids) == library.decode(ids)


def test_a_place_without_a_fitting_piece_is_taken_back():
    """A small invented vocabulary in which the longest piece at the start leads nowhere."""
    scores = {"a": 0, "b": 0, "c": 0, "bc": -1, "ab": -2, "abc": -3}
    coder = piece_encoding.PieceCoder(({p: (i, s) for i, (p, s) in enumerate(scores.items())}, [*range(100, 356)], {}))
    for word in ("abc", "ab", "abcb", "aabbcc", "abx", "bcab"):
        assert coder.split(word) == coder.merge(word)


def test_digests_of_odd_rows(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    rows = [(i, t, "old") for i, t in enumerate([*ODD, None, ODD[2]])]
    made = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in piece_encoding.add_piece_digests(made, PATH).collect()}
    for i, text, _ in rows:
        ids = library.encode(text or "")
        assert got[i].n_tokens == len(ids) and got[i].text == text
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_encoding.add_piece_digests(made.limit(0), PATH).count() == 0
