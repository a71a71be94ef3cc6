"""Cached word ids against the plain tokenizer, on texts made up here."""

import random

import numpy as np

from procura.llm.packing import default_tokenizer
from procura.llm.word_ids import WordEncoder

PARTS = ["tree", "Größe", "naïve", "дерево", "木", "it's", "'tis", "'s", "'", "’", ",", "...", "!?", ")", "№", "5", "12", "_", "-", "İ", "Σ", "ς", "é", "́", "🙂", " ", " ", "\x1c", "ª", "ⅷ", "<|endoftext|>"]


def test_ids_equal_the_plain_tokenizer():
    rng = random.Random(1)
    encoder = WordEncoder(default_tokenizer("word_bpe_49k.json"))
    assert encoder.splits_letters
    texts = ["".join(rng.choice([*PARTS, " ", " ", "\n", "t", "s"]) for _ in range(rng.randint(0, 60))) for _ in range(3_000)]
    # Rare parts alone, so that they don't send a whole group of words the slow way.
    texts += ["".join(rng.choice([*PARTS[:21], " ", " ", "ll"]) for _ in range(40)) for _ in range(3_000)]
    for k in range(0, len(texts), 100):
        plain = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts[k : k + 100]]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts[k : k + 100])] == plain
