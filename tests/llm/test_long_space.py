"""Texts with very long white space, which a pattern that tracks back can't read at once."""

import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlens.llm import grouped_packing, token_matrix, tokens
from chainlens.llm.tokens import tokenizer_file


def test_ids_equal_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "LONG_SPACE", 5)
    library, coder = Tokenizer.from_file(tokenizer_file()), tokens.TextEncoder(*tokens.read_vocabulary(tokenizer_file()))
    parts = ["a", " b", "é", "<|endoftext|>", " " * 4, " " * 5, " " * 37, "\n" * 9, "\t \n" * 5, "\x85" * 6, "\x1c" * 7, " ."]
    rng = np.random.default_rng(3)
    for _ in range(1500):
        text = "".join(parts[k] for k in rng.integers(0, len(parts), rng.integers(1, 7)))
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n " * 600_000 + "b"])
def test_long_space_is_packed_whole(spark, text):
    made = spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string")
    start = time.time()
    pieces = grouped_packing.pack(made, tokenizer_file()).collect()
    n = sum(r.length for r in pieces if r.doc_id == 1)
    assert len(text) / 900 < n <= len(text) + 1 and time.time() - start < 120
    assert sum(r.segments[-1] for r in token_matrix.matrix(made, tokenizer_file()).collect()) == sum(r.length for r in pieces)
