"""Token counts under a unigram vocabulary, by dynamic programming over a trie of pre-tokens.

The best segmentation of a word's first characters doesn't depend on what
follows, so words that share a prefix share its scores. Sorted distinct words
are the trie in depth-first order: going from one word to the next keeps the
scores of their common prefix and computes only the new characters. The count
at a word's last character is stored, and texts are counted by lookup.
"""

from __future__ import annotations

import math
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
CACHED_WORDS = 1_000_000

_counters: dict[str, TrieCounter] = {}


class TrieCounter:
    """Numbers of tokens of words, for pieces with log probabilities.

    A character that no piece covers costs ``unknown`` per UTF-8 byte and counts
    as that many tokens.
    """

    def __init__(self, pieces: dict[str, float], unknown: float | None = None):
        self.pieces = pieces
        # Ends of pieces: looking back from a character stops where no piece can begin earlier.
        self.tails = {piece[k:] for piece in pieces for k in range(len(piece))}
        self.unknown = unknown if unknown is not None else min(pieces.values(), default=-10.0) - 10.0
        self.counts: dict[str, int] = {}

    @classmethod
    def of_model(cls, path: str) -> TrieCounter:
        """Counter for the pieces of a sentencepiece file; piece probabilities follow Zipf's law by rank."""
        if path not in _counters:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
            total = math.log(sum(1 / rank for rank in range(1, len(usable) + 1)))
            _counters[path] = cls({model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(usable, 1)})
        return _counters[path]

    def learn(self, words: set[str]) -> None:
        """Store the counts of new words."""
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        pieces, tails = self.pieces, self.tails
        scores, tokens, before = [0.0], [0], ""
        for word in sorted(words.difference(self.counts)):
            text = WORD_START + word
            shared = len(commonprefix((before, text)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, count = scores[end - 1] + self.unknown * size, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    tail = text[start:end]
                    if tail not in tails:
                        break
                    if tail in pieces and scores[start] + pieces[tail] > best:
                        best, count = scores[start] + pieces[tail], tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            before = text

    def count_texts(self, texts: list[str]) -> list[int]:
        words = [text.split() for text in texts]
        self.learn(set().union(*words))
        known = self.counts.__getitem__
        return [sum(map(known, each)) for each in words]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    Words are what white space separates. Null and empty texts have 0 of both.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter, texts, found = TrieCounter.of_model(model_path), texts.fillna("").tolist(), []
        for k in range(0, len(texts), 1000):
            found += counter.count_texts(texts[k : k + 1000])
        return pd.DataFrame({"n_words": [len(t.split()) for t in texts], "n_tokens": found})

    return docs.select("doc_id", count("text").alias("_c")).select("doc_id", "_c.*")
