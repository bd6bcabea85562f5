"""Words too long to rescan for every merge are encoded like the tokenizers library encodes them."""

from __future__ import annotations

import os
import random
import time

import numpy as np
from tokenizers import Tokenizer

from shopledger.llm.bpe import Codec, read_vocabulary


def test_long_words_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library, rng = Codec(read_vocabulary(path)), Tokenizer.from_file(path), random.Random(2)
    texts = ["a" * 65, "ab" * 5000, "é" * 999, "🎉" * 300, "=" * 70, " " * 500 + "x"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(60, 900))) for letters in ("aeiounst", "abc", "ééa", "1234567890", "-=") * 8]
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_million_letters_take_seconds():
    codec = Codec(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    text, start = "abcde" * 200_000, time.monotonic()
    assert codec.decode(codec.encode(text)) == text and time.monotonic() - start < 60
