"""Byte-level BPE token ids with an existing vocabulary, and the way back to text.

The merge ranks are turned into a sentencepiece model: every byte becomes a character of
its own, every token a piece, and lower ranks score higher, so the merges come in rank order.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfwatch.llm.columns import add_columns, read_table

# Split pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""" \
    .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
_split = regex.compile(_SPLIT).findall
# The same for texts of ASCII and Latin letters only, where the faster module has equal classes.
_unusual = re.compile(r"[^\t-\r -\x7f\u00c0-\u024f]").search
_split_latin = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall

_BYTE_CHARS = {b: 256 + b for b in range(256)}
_REMEMBERED = 1 << 17
_PARTS_AT_ONCE = 100_000


def split(text: str) -> list[str]:
    """The pre-tokens of a text; joined, they are the text."""
    return _split(text) if _unusual(text) else _split_latin(text)


def to_piece(token: bytes) -> str:
    """One character per byte: U+0100 for byte 0 and so on, none of which is white space."""
    return token.decode("latin-1").translate(_BYTE_CHARS)


def from_piece(piece: str) -> bytes:
    return bytes(ord(c) - 256 for c in piece)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank per line) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks aren't 0, 1, 2, ...")
    return [token for _, token in ranked]


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks of `tokens`."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=to_piece(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class Encoder:
    """Texts to little-endian unsigned 32-bit ids. Recent pre-tokens are remembered, a bounded number."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        own = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size() - 1)]
        # A pre-token that is a token itself is that token, even where merging by rank doesn't reach it.
        self.unreached = {piece: [i] for i, (piece, ids) in enumerate(zip(own, self._merge(own), strict=True))
                          if ids != [i]}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        done, held, n = [], [], 0
        for text in texts:
            held.append(split(text or ""))
            n += len(held[-1])
            if n >= _PARTS_AT_ONCE:
                done += self._join(held)
                held, n = [], 0
        return done + self._join(held)

    def _merge(self, pieces: list[str]) -> list[list[int]]:
        return self.pieces.encode(pieces, num_threads=1) if pieces else []

    def _join(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({part for parts in texts for part in parts if part not in known})
        pieces = [to_piece(part.encode()) for part in new]
        for part, piece, ids in zip(new, pieces, self._merge(pieces), strict=True):
            ids = self.unreached.get(piece, ids)
            known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join([known[part] for part in parts]) for parts in texts]


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of this process, which tasks that follow each other share."""
    return Encoder(model)


def decoder(pieces: sentencepiece.SentencePieceProcessor) -> Callable[[bytes | None], bytes]:
    """A function from little-endian unsigned 32-bit ids to the bytes that they stand for."""
    token = [from_piece(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size() - 1)].__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", keep_text: bool = True,
                     decode: bool = False) -> DataFrame:
    """Add `token_ids` (binary: little-endian unsigned 32-bit ids, no special tokens) and `n_tokens` (long).

    Every whole text is encoded, each match of the split pattern by itself. Null and
    empty texts have no tokens. Columns of those two names are replaced. Without `keep_text` the
    result has no texts, which then needn't come back from the tasks that encode. With `decode` it also has
    `decoded`, as `decode_documents` adds it, made by the same worker processes.
    """
    def start():
        encode = encoder(model)
        if not decode:
            return lambda texts: [encode(texts)]
        back = decoder(encode.pieces)

        def both(texts: list) -> list:
            ids = encode(texts)
            return [ids, [back(x) for x in ids]]
        return both

    return add_columns(docs, text, "token_ids binary" + ", decoded binary" * decode, start, keep_text) \
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, model: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Add `decoded` (binary), the bytes that the ids stand for. Null ids give no bytes."""
    def start():
        back = decoder(sentencepiece.SentencePieceProcessor(model_proto=model))
        return lambda rows: [[back(ids) for ids in rows]]
    return add_columns(encoded, token_ids, "decoded binary", start)


def vocabulary_model(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The model of a rank file in `folder`, which is TOKENIZER_DIR by default."""
    return piece_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of what they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary_model(), keep_text=False, decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
