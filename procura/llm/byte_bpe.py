"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

Long texts are cut into overlapping chunks that are split into pre-tokens
independently of one another. Inside an overlap both neighbours know the
pre-token boundaries; from the first boundary on which they agree, all later
ones agree too, so the text can be cut there and every piece be encoded on its
own. Memory is bounded by the chunk, not by the text. Decoding joins the
tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary splits a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_encodings: dict[str, ByteEncoder] = {}


class ByteEncoder:
    """Encodes texts by a file of ranks ("base64-bytes rank" per line)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)

    @classmethod
    def of(cls, path: str) -> ByteEncoder:
        """The worker's encoder of a file, read once."""
        if path not in _encodings:
            _encodings[path] = cls(path)
        return _encodings[path]

    def boundaries(self, text: str, start: int, end: int, stop: int) -> list[int]:
        """Starts of the pre-tokens found from ``start`` on; only those before ``end`` that later text can't move.

        The scan sees the text up to ``stop``. A pre-token that reaches it may go
        on behind it, and white space before it may split otherwise.
        """
        return [m.start() for m in self.pattern.finditer(text, start, stop) if m.start() < end and (m.end() < stop or stop == len(text))]

    def pieces(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
        """``text`` cut at pre-token boundaries into pieces of about ``chunk`` characters."""
        cuts, at = [0], chunk
        while at < len(text):
            width = overlap
            while True:
                # The left neighbour's view starts a whole overlap earlier, so it knows the true boundaries first.
                stop = min(len(text), at + 2 * width)
                left = self.boundaries(text, max(cuts[-1], at - width), at + width, stop)
                right = set(self.boundaries(text, at, at + width, stop))
                agreed = next((b for b in left if b > at and b in right and self._certain(text, b)), None)
                if agreed is not None or stop == len(text):
                    break
                width *= 4
            if agreed is None:
                break
            cuts.append(agreed)
            at = agreed + chunk
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]

    @staticmethod
    def _certain(text: str, at: int) -> bool:
        """White space after other text always starts a pre-token, whatever came before."""
        return text[at].isspace() and not text[at - 1].isspace()

    def encode(self, text: str) -> list[int]:
        if len(text) <= CHUNK_CHARS:
            return self.encoding.encode_ordinary(text)
        return [i for piece in self.pieces(text) for i in self.encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``ids``: the token ids of every whole text; null texts have none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = ByteEncoder.of(ranks_path)
        return texts.fillna("").map(encoder.encode)

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``content``: the bytes that ``ids`` stand for (null ids: none)."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoder = ByteEncoder.of(ranks_path)
        return ids.map(lambda x: b"" if x is None else encoder.decode([int(i) for i in x]))

    return encoded.select("doc_id", decode("ids").alias("content"))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the bytes decoded from them.

    ids_sha256 covers the decimal ids joined by one space, decoded_sha256 the
    decoded bytes; both are lower-case hexadecimal. A null text counts as empty.
    Equal to hashing :func:`encode_documents` and :func:`decode_documents`, but
    the ids never leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = ByteEncoder.of(ranks_path), []
        for text in texts.fillna(""):
            ids = encoder.encode(text)
            joined = " ".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("_d")).select("doc_id", "_d.*")
