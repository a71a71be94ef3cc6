"""Token ids of whole texts through a cache of words, for tokenizers that never join words.

Texts hold the same words over and over, so a task encodes each distinct word
once and looks the rest up. That is exact for tokenizers whose tokens end at
white space; normalisation, splitting and merging are done by the tokenizer's
own parts. Most words are letters, perhaps with punctuation behind them; where a
tokenizer ignores case and splits these in just that way, it is spared that work.
"""

from __future__ import annotations

import os
import string
from itertools import accumulate, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept per Python worker (about 250 bytes each) before the cache starts anew.
CACHED_WORDS = 200_000

# How byte-level tokenizers write bytes: printable ones as their Latin-1 character, the rest from U+0100 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = dict(zip(sorted(set(range(256)) - _PRINTED), range(256, 512), strict=False))
# Punctuation that is cut off words before they are looked up, so that fewer are distinct.
_TAIL = r'.,:;!?)\]}"%#&*$'
# Letters before it that normalising never changes.
_ENDS = "a-zß-öø-įı-ſа-яё"
# Words by which an encoder tests whether its tokenizer splits letters from punctuation.
_PROBES = ("tree", "Tree,", "größe...", "дерево!?", "木", "'s'", "naïve).")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.splits_letters = not any(set(_TAIL) & set(token) for token in self.added) and all(self._split_word(w.lower()) in (None, self._whole(w)) for w in _PROBES)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The worker's encoder of a file; tasks that share a worker load it once."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def forget(self) -> None:
        """Free the memory of all cached words."""
        self.words, self.pieces = {}, {}
        pa.default_memory_pool().release_unused()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; every distinct word of all of them is looked up or encoded once."""
        column = pa.array(texts, pa.large_string())
        if self.splits_letters:
            column = pc.replace_substring_regex(pc.ascii_lower(column), rf"([{_ENDS}])([{_TAIL}]+)(\s|$)", r"\1 \2\3")
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        tokens, sizes = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = coded.indices.to_numpy()
        counts, starts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.append(0, np.cumsum(counts))
        # The tokens of each word in turn: where they are less where they go, plus where they go.
        placed = tokens[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
        return [placed[a:b] for a, b in pairwise(bounds)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        found = list(map(self.words.get, words))
        rest = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            # Normalising leaves such words as they are.
            if self.splits_letters and word.isascii() and word.isalpha():
                tokens = self.tokenizer.model.tokenize(word)
                found[i] = self.words[word] = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            else:
                rest.append(i)
        for k in range(0, len(rest), 1000):
            part = rest[k : k + 1000]
            self._learn([words[i] for i in part])
            for i in part:
                found[i] = self.words[words[i]]
        return found

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of what the tokenizer merges on its own."""
        if (ids := self.pieces.get(piece)) is None:
            tokens = self.tokenizer.model.tokenize(piece)
            ids = self.pieces[piece] = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def _split_word(self, word: str) -> bytes | None:
        """Ids of a normalised word of letters and then punctuation; None for other words."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return None
        piece = letters if letters.isascii() else letters.encode("utf-8").decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._piece(piece) + self._piece(word[len(letters) :]) if len(letters) < len(word) else self._piece(piece)

    def _learn(self, words: list[str]) -> None:
        joined = " ".join(words)
        spans = self.tokenizer.normalizer.normalize_str(joined).split(" ")
        # Words with other white space inside or an added token go through the whole tokenizer one by one.
        if len(joined.split()) != len(words) or len(spans) != len(words) or any(a in joined for a in self.added):
            for word in words:
                self.words[word] = self._whole(word)
            return
        if self.splits_letters:
            others = []
            for word, span in zip(words, spans, strict=True):
                if (ids := self._split_word(span)) is None:
                    others.append((word, span))
                else:
                    self.words[word] = ids
            if not others:
                return
            words, spans = zip(*others, strict=True)
        found: list[list[bytes]] = [[] for _ in words]
        ends = list(accumulate(len(span) + 1 for span in spans))
        at = 0
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(spans)):
            while start >= ends[at]:
                at += 1
            found[at].append(self._piece(piece))
        for word, ids in zip(words, found, strict=True):
            self.words[word] = ids[0] if len(ids) == 1 else b"".join(ids)
