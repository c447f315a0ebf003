"""Byte-level BPE encoding of whole texts and decoding back to their bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import documents, map_texts, ragged

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern the rank file was made for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters that the pattern's \s matches.
_WHITE = "\t-\r \x85\xa0  -     　"
# A run this long overflows the backtracking stack of `\s+(?!\S)`.
_LONG_RUN = re.compile(f"[{_WHITE}]{{10000,}}")
# No match of the pattern holds white space after another character.
_SAFE_CUT = re.compile(f"[^{_WHITE}](?=[{_WHITE}])")
# Texts longer than this many characters are encoded in pieces.
PIECE_CHARS = 1 << 18


@lru_cache(maxsize=4)
def _encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, list[bytes]]:
    """One encoding by the split pattern, one for a lone run of white space, and
    the bytes of each id.  Loaded once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    run = tiktoken.Encoding("run", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return split, run, tokens


def safe_pieces(text: str, most: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text where every match of the split pattern ends anyway.

    Yields (piece, whether it is one long run of white space).  The last
    character of such a run belongs to the word behind it.
    """
    at = 0
    for found in _LONG_RUN.finditer(text):
        end = found.end() if found.end() == len(text) else found.end() - 1
        yield from _cut(text, at, found.start(), most)
        yield text[found.start() : end], True
        at = end
    yield from _cut(text, at, len(text), most)


def _cut(text: str, at: int, end: int, most: int) -> Iterator[tuple[str, bool]]:
    while end - at > most:
        found = _SAFE_CUT.search(text, at + most, end)
        if not found:
            break
        yield text[at : found.end()], False
        at = found.end()
    if at < end:
        yield text[at:end], False


def encode_text(text: str, rank_file: str) -> list[int]:
    """Token ids of a text; strings that look like special tokens are plain text."""
    split, run, _ = _encodings(rank_file)
    if len(text) < 10000:
        return split.encode_ordinary(text)
    return [i for piece, white in safe_pieces(text) for i in (run if white else split).encode_ordinary(piece)]


def decode_ids(ids: list[int], rank_file: str) -> bytes:
    """The raw bytes that the ids stand for, valid UTF-8 or not."""
    return b"".join(map(_encodings(rank_file)[2].__getitem__, ids))


def rank_path(folder: str | None = None) -> str:
    """The rank file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    folder: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Encode every text and decode the ids again.

    Output: id, the columns `keep`, `ids` (array of int), `decoded` (the bytes of
    the ids).  An empty or null text has no ids.  The tokenizer's folder must exist on every
    executor.  One narrow pass: no shuffle, and memory bounded by a slice of
    texts plus their ids.
    """
    path = rank_path(folder)

    def work(texts: list[str | None]) -> list[pa.Array]:
        ids = [encode_text(t, path) if t else [] for t in texts]
        decoded = pa.array([decode_ids(i, path) for i in ids], type=pa.binary())
        return [ragged([np.array(i, dtype=np.int32) for i in ids], pa.int32()), decoded]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    return map_texts(docs, [id_col, *(keep or [])], text_col, fields, work)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: token count, digest of its ids, digest of the decoded bytes."""
    encoded = encode(documents(spark, sf_dir))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
