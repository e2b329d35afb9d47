"""Byte-level BPE encoding and decoding through a sentencepiece model.

A byte-level vocabulary (token bytes and their merge ranks) is written out as a
sentencepiece BPE model: every byte becomes one letter, every token the string
of its bytes' letters, and a token's score is its negative rank, so the
library merges pairs in rank order.  Normalisation is the identity.  Texts are
cut by the vocabulary's split pattern first and each part is encoded by
itself; decoding maps the pieces' letters back to bytes.

A null text counts as empty and gives no tokens; decoding null or no tokens
gives no bytes.  Other columns pass through; a column with an output's name is
replaced.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table, sha256_hex

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Byte b is written as the letter with code point 256 + b: none is white space or a control.
FIRST_LETTER = 256
TO_LETTERS = {b: FIRST_LETTER + b for b in range(256)}
TO_BYTES = {FIRST_LETTER + b: b for b in range(256)}

# A task remembers the tokens of so many parts of texts, none longer than this, before it starts afresh.
REMEMBERED_PARTS = 100_000
REMEMBERED_LETTERS = 32
# Rows of a batch that are turned into results at a time, so that a task never holds the results of a whole batch.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    normal, unknown, bpe = 1, 2, 2
    scored = [(t.decode("latin-1").translate(TO_LETTERS), -float(rank), normal) for rank, t in enumerate(tokens)]
    pieces = b"".join(
        _message(1, _message(1, piece.encode()) + b"\x15" + struct.pack("<f", score) + b"\x18" + _varint(kind))
        for piece, score, kind in [*scored, ("<unk>", 0.0, unknown)])
    trainer = b"\x18" + _varint(bpe) + b"\x20" + _varint(len(tokens) + 1)
    # No prefix space is added, no white space removed or replaced.
    normaliser = _message(1, b"identity") + b"\x18\x00\x20\x00\x28\x00"
    return pieces + _message(2, trainer) + _message(3, normaliser)


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of ``batches`` in smaller pieces that share their memory."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


class PartEncoder(dict):
    """Token ids of text parts as the bytes of 32-bit integers, encoded when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.processor.encode(part.encode("utf-8").decode("latin-1").translate(TO_LETTERS))).tobytes()
        if len(part) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED_PARTS:
                self.clear()
            self[part] = ids
        return ids


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text.  ``vocabulary`` is a rank file the driver can open."""
    model = serialise_model(read_ranks(vocabulary))

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, encoder = regex.compile(pattern), PartEncoder(model)
        for texts in slices(batches):
            rows = [b"".join(map(encoder.__getitem__, split.findall(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return docs.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each row's token ids stand for.

    Each id is looked up in the model's list of pieces by a Spark expression, so
    a task that has just encoded its texts needs no second Python worker.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(read_ranks(vocabulary)))
    # Bytes are written as the first 256 characters here; none of these separates pieces.
    pieces = F.split(F.lit(chr(FIRST_LETTER).join(
        processor.id_to_piece(i).translate(TO_BYTES) for i in range(processor.get_piece_size()))), chr(FIRST_LETTER))
    text = F.array_join(F.transform(F.col(ids), lambda i: pieces[i]), "")
    return df.withColumn(decoded, F.coalesce(F.encode(text, "ISO-8859-1"), F.lit(b"")))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the bytes they decode to."""
    both = decode(encode(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       sha256_hex(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                       sha256_hex(F.col("decoded")).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and report both as digests to compare across runs."""
    return token_digests(read_table(spark, folder, "documents"), default_vocabulary())
