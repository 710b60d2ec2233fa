"""Ranked lexical search: the best documents for each of many queries, by exact integer scores.

Queries (items) come in blocks. A block's different terms, numbered, are its vocabulary. Each document is
read once and keeps its counts of these terms alone. Scores are then products of dense tiles: term
weights of all items times impacts of some hundred documents, term by term. Products run in float64;
every partial sum stays below 2^53, where float64 holds all integers, so the order of additions can't
change a score. A task keeps the best documents of each item from tile to tile, ties included.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adflow.session import new_path, write_table

#: Items, and characters of their texts, that are searched in one pass over the documents.
ITEMS, ITEM_CHARS = 1000, 20_000_000
#: Documents and terms of a tile.
DOCUMENTS, TERMS = 512, 2048
#: No impact reaches this.
IMPACT = 1_000_000
#: Stands for a missing id, which comes last among equals.
NO_ID = (1 << 63) - 1

#: ASCII letters in lower case, digits, and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms of the whole text) and, for terms of the vocabulary, ``term`` and ``tf``."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                found = [terms(text) for text in part.column(1).to_pylist()]
                n = np.array([len(t) for t in found], np.int64)
                known = np.fromiter((i for t in found for i in map(vocabulary.get, t, repeat(size))), np.int64, n.sum())
                cells = np.repeat(np.arange(len(found)), n) * (size + 1) + known
                cells, tf = np.unique(cells[known < size], return_counts=True)
                offsets = np.searchsorted(cells, np.arange(len(found) + 1) * (size + 1))
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (cells % (size + 1), tf)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), *lists], ["doc_id", "n", "term", "tf"])

    given = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text").cast("string"))
    return given.mapInArrow(run, "doc_id long, n long, term array<int>, tf array<int>")


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of each item with the highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < k
    return item[keep], doc[keep], score[keep]


def tile_scores(weights: list[tuple[np.ndarray, np.ndarray, np.ndarray]], items: int, impacts: np.ndarray) -> np.ndarray:
    """Scores of a tile's documents (rows) for all items, as whole numbers.

    weights: for each tile of terms the item, the term within the tile and the weight. impacts:
    documents by terms, padded to whole tiles.
    """
    scores = np.zeros((len(impacts), items), np.int64)
    parts = np.split(impacts, max(len(weights), 1), axis=1)
    for part, (item, term, weight) in zip(parts, weights, strict=True):
        tile = np.zeros((part.shape[1], items))
        tile[term, item] = weight
        if tile.sum(axis=0).max() * IMPACT < 1 << 53:
            scores += (part @ tile).astype(np.int64)
        else:  # a term repeated very often in one item
            scores += part.astype(np.int64) @ tile.astype(np.int64)
    return scores


def search_block(docs: DataFrame, queries: list[list[bytes]], k: int, size: tuple[int, int]) -> DataFrame:
    """``item`` (position in ``queries``), ``doc_id`` and ``score`` of each item's best documents in every
    task, all that can be among the best of the whole."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}))}
    counted = write_table(count_terms(docs, vocabulary), new_path(spark, "term_counts"))
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = dict(counted.select(F.explode("term").alias("term")).groupBy("term").count().collect())

    def weight(term: int) -> int:
        return math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df.get(term, 0) + 1)))

    cells = [(i, vocabulary[t], n * weight(vocabulary[t])) for i, q in enumerate(queries) for t, n in Counter(q).items()]
    item, term, value = np.array(sorted(cells, key=lambda c: c[1]), np.int64).reshape(-1, 3).T
    documents_of_tile, terms_of_tile = size
    tiles = max(-(-len(vocabulary) // terms_of_tile), 1)
    cuts = np.searchsorted(term, np.arange(tiles + 1) * terms_of_tile)
    weights = [(item[a:b], term[a:b] % terms_of_tile, value[a:b]) for a, b in zip(cuts, cuts[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3
        least = np.ones(len(queries), np.int64)  # what a score must reach to be among the best so far
        for batch in batches:
            for start in range(0, batch.num_rows, documents_of_tile):
                part = batch.slice(start, documents_of_tile)
                doc, n = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                lists = part.column(2)
                row = np.repeat(np.arange(len(doc)), lists.value_lengths().to_numpy(zero_copy_only=False))
                tf = part.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                m = 25 + 75 * n * total.documents // max(total.terms, 1)
                impacts = np.zeros((len(doc), tiles * terms_of_tile))
                impacts[row, lists.flatten().to_numpy(zero_copy_only=False)] = 1000 * IMPACT * tf // (1000 * tf + 8 * m[row])
                scores = tile_scores(weights, len(queries), impacts)
                if len(doc) > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                at, found = np.nonzero(scores >= least)
                best = best_of(*(np.concatenate(p) for p in zip(best, (found, doc[at], scores[at, found]), strict=True)), k)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def blocks_of_items(items: DataFrame) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and (len(block) == ITEMS or size + len(row[1] or "") > ITEM_CHARS):
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, tile: tuple[int, int] = (DOCUMENTS, TERMS)) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    docs needs ``doc_id`` (integer) and ``text``; items needs ``item_id`` and ``text``. Other columns are
    ignored, whatever their names. Rare terms weigh more, repeats in a document add ever less, and long
    documents need more of them. Only scores above 0 are ranked, equal ones by ascending ``doc_id``, a
    missing id last. An item without terms, or with none that a document has, gets no row. Each row of
    items is ranked on its own, repeated or not; repeated documents take a rank each. Items are read in
    blocks, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    columns = items.select("item_id", F.col("text").cast("string"))
    kind = columns.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for block in blocks_of_items(columns):
        found = search_block(docs, [terms(text) for _, text in block], k, tile)
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, item_id {kind}")
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        out = out.union(found.join(names, "item").select("item_id", "rank", doc_id, "score"))
    return out
