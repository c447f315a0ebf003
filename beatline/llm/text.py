"""Shared pieces of the text operators: reading tables, Arrow batches, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of text handled at once inside a task; bounds the Python objects alive.
SLICE_ROWS = 256
# Bytes of one text hashed at once; a longer text is hashed piece by piece.
PIECE_BYTES = 1 << 20


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def id_hash(doc_id: Column, seed: int = 17) -> Column:
    """A pseudo-random number in [0, 1) fixed by the id, so a retried task
    draws the same rows again."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(rows: DataFrame, id_col: str, most: int, seed: int = 17) -> DataFrame:
    """About `most` rows where there are more, picked by the hash of their id.

    One count and a filter: the texts stay where they are.
    """
    n = rows.count()
    return rows.filter(id_hash(F.col(id_col), seed) < most / n) if n > most else rows


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text_col: str,
    fields: list[T.StructField],
    work: Callable[[list[str | None]], list[pa.Array]],
) -> DataFrame:
    """Run `work` over slices of texts; it returns one Arrow array per field.

    Output: the columns `keep` followed by `fields`, one row for each input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*keep, *[f.name for f in fields]]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(len(keep)).to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *work(texts)], names)

    schema = T.StructType([*[docs.schema[c] for c in keep], *fields])
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def ragged(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrays of differing lengths as one Arrow list array."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


# ASCII white space ends a word; its weight of zero keeps it out of the hash.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_WEIGHT = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_WEIGHT[_SPACE] = 0
_BASE = np.uint64(0x5851F42D4C957F2D)


class _Powers:
    table = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> np.ndarray:
        if len(cls.table) < n:
            steps = np.full(max(n, 1 << 12), _BASE, dtype=np.uint64)
            steps[0] = 1
            cls.table = np.cumprod(steps)
        return cls.table


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of `data`, in order.

    Words are the maximal runs of bytes that are not ASCII white space.
    """
    return beginning_hashes(data, ())[0]


def beginning_hashes(data: bytes, lengths: tuple[int, ...]) -> np.ndarray:
    """One row with the hash of every word, then one row for each of `lengths`,
    where only the first so many bytes of a word count."""
    if len(data) <= PIECE_BYTES:
        return _piece_hashes(data, lengths)
    parts, at = [], 0
    while at < len(data):
        end = at + PIECE_BYTES
        if end < len(data):
            window = np.frombuffer(data, dtype=np.uint8, offset=end)
            step = PIECE_BYTES
            for lo in range(0, len(window), step):
                found = np.flatnonzero(_SPACE[window[lo : lo + step]])
                if len(found):
                    end += lo + int(found[0])
                    break
            else:
                end = len(data)
        parts.append(_piece_hashes(data[at:end], lengths))
        at = end
    return np.concatenate(parts, axis=1)


def _piece_hashes(data: bytes, lengths: tuple[int, ...]) -> np.ndarray:
    b = np.frombuffer(data, dtype=np.uint8)
    inside = ~_SPACE[b]
    if not inside.any():
        return np.zeros((1 + len(lengths), 0), dtype=np.uint64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    place = np.arange(len(b))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(b))))
    weights = _BYTE_WEIGHT[b] * _Powers.upto(int(place.max()) + 1)[place]
    rows = [np.add.reduceat(weights, starts)]
    for length in lengths:
        rows.append(np.add.reduceat(np.where(place < length, weights, np.uint64(0)), starts))
    return _mixed(np.stack(rows))


# ASCII signs other than letters, digits and white space part words too.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() or chr(b).isspace() else 32 for b in range(256))


def plain_words(text: str) -> np.ndarray:
    """Word hashes that ignore case and ASCII punctuation."""
    return word_hashes(plain_bytes(text))


def plain_bytes(text: str) -> bytes:
    return text.lower().encode().translate(_PLAIN)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; a shorter sequence gives one for the whole."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += words[k : len(words) - size + 1 + k]
        out ^= out >> np.uint64(29)
    return _mixed(out)
