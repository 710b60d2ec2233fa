"""Fingerprints of documents that say how much of one text is in another, however unequal they are.

A text's fingerprint holds every hash of its shingles that lies below a fixed fraction of the range of
hashes. So it grows with the text, and what two texts share is kept or left out in both alike. The share
of the smaller fingerprint that the larger one has estimates how much of the smaller text is in the
larger. Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE = 5
#: One hash in so many is kept.
SCALE = 8


#: Odd numbers that mix hashes of words into those of shingles.
MIX = 0x9E3779B97F4A7C15


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """A hash for each ``shingle`` words in a row; a shorter text is one shingle."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    shingle = min(shingle, len(words))
    factors = (np.uint64(pow(MIX, k + 1, 1 << 64)) for k in range(shingle))
    mixed = sum(hashes[k : len(words) - shingle + 1 + k] * factor for k, factor in enumerate(factors))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(MIX)  # all bits count in the highest ones
    return mixed ^ (mixed >> np.uint64(29))


def sketch(text: str | None, shingle: int = SHINGLE, scale: int = SCALE) -> np.ndarray:
    """The kept hashes of a text, ascending."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = shingle_hashes(words, shingle)
    below = hashes[hashes < np.uint64((1 << 64) // scale)]
    return np.unique(below) if len(below) else hashes.min(keepdims=True)


def fingerprints(
    docs: DataFrame, texts: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",), shingle: int = SHINGLE, scale: int = SCALE
) -> DataFrame:
    """The columns ``keep`` as they are, and in place of each column of ``texts`` the fingerprint of the
    whole text: an array of hashes, ascending as unsigned numbers.

    A shingle is ``shingle`` words in a row, whatever the case of ASCII letters and the white space
    between them; a shorter text is one shingle. One hash in ``scale`` is kept. A text with none below
    the limit keeps its smallest, so only null texts and those without words have an empty fingerprint.
    Other columns are ignored, and repeated rows get equal fingerprints.
    """
    given = docs.select(*keep, *(F.col(t).cast("string").alias(t) for t in texts))
    schema = T.StructType([*given.schema.fields[: len(keep)], *(T.StructField(t, T.ArrayType(T.LongType())) for t in texts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                prints = ([sketch(t, shingle, scale).view(np.int64) for t in c.to_pylist()] for c in part.columns[len(keep) :])
                arrays = [*part.columns[: len(keep)], *(pa.array(p, pa.list_(pa.int64())) for p in prints)]
                yield pa.RecordBatch.from_arrays(arrays, [*keep, *texts])

    return given.mapInArrow(run, schema)


def in_order(hashes: Column) -> Column:
    """Hashes as unsigned numbers, ascending: those without the sign bit come first."""
    return F.concat(F.filter(F.array_sort(hashes), lambda h: h >= 0), F.filter(F.array_sort(hashes), lambda h: h < 0))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of the shingles of two texts together."""
    every = in_order(F.array_union(a, b))
    below = F.filter(every, lambda h: (h >= 0) & (h < F.lit((1 << 64) // scale)))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(every, 1, 1))


def likeness(a: Column, b: Column) -> Column:
    """The share of the smaller fingerprint that the larger one has, from 0 to 1. Two empty fingerprints
    are alike, an empty one is like no other."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(prints, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
