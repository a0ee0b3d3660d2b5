"""Cached encoding against the plain tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanscope.llm.word_cache import WordCache

#: Characters at which tokenizers cut, fold case or compose accents.
PARTS = [*"aABKJjEe's.,!?;:  \n\n\t\r019-_#&", "́", "̌", "é", "İ", "ß", "K", "Σ", " ", "　", "漢", "😀", "\x1c", " 's", "'LL"]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_cached_ids_equal_the_tokenizers(name):
    path, rng = f"{os.environ['TOKENIZER_DIR']}/{name}.json", np.random.default_rng(3)
    plain, cache = Tokenizer.from_file(path), WordCache(path, most_pieces=500)
    for _ in range(20):
        texts = ["".join(rng.choice(PARTS, rng.integers(0, 40))) for _ in range(200)] + [None, ""]
        for text, ids in zip(texts, cache.encode(pa.array(texts, pa.string()))):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
