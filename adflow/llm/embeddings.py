"""Near-duplicate vectors by iterative quantisation.

A rotation is learned so that the signs of the rotated vectors are balanced bits that lose little.
The bits are cut into the keys of several Hamming tables; near vectors share the key of one table
at least. All members of a bucket are compared by the cosine of their original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.llm.components import components
from adflow.llm.simhash import whole_groups
from adflow.session import new_path, write_table

#: Members of a bucket that are compared in one go. Larger buckets are cut into slices, and each
#: two slices are compared in a group of their own.
SLICE = 1_000
#: Vectors in a bucket, on average over all buckets.
BUCKET = 16


def learn_rotations(sample: np.ndarray, count: int, rounds: int = 50, seed: int = 42) -> np.ndarray:
    """Rotations whose sign bits are closest to the rotated sample, side by side."""
    rng, d = np.random.default_rng(seed), sample.shape[1]
    out = []
    for _ in range(count):
        rotation = np.linalg.qr(rng.standard_normal((d, d)))[0]
        for _ in range(rounds if len(sample) else 0):
            codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ codes)
            rotation = left @ right
        out.append(rotation)
    return np.hstack(out)


def table_plan(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a key and number of tables, for ``recall`` of pairs at the given cosine.

    Two vectors differ in a bit with a chance of their angle over pi.
    """
    bits = min(30, max(1, math.ceil(math.log2(max(2, n / BUCKET)))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix of links connects."""
    left, out = near.any(axis=1), []
    while left.any():
        at = int(np.argmax(left))
        left[at] = False
        edge = [at]
        while len(edge):
            reached = np.flatnonzero(near[edge].any(axis=0) & left)
            left[reached] = False
            out += [(at, r) for r in reached.tolist()]
            edge = reached
    return out


def near_vectors(
    vectors: DataFrame,
    least: float = 0.9,
    design_recall: float = 0.99,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more that the tables bring together.

    vectors needs ``vec_id`` (integer, distinct) and ``embedding`` (array of numbers); other
    columns are ignored, whatever their names. Returns one row for each vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest ``vec_id`` that
    links reach, its own included) and ``kept`` (it is that one). Vectors that are null, empty or
    zero, or hold a null or non-finite number, have no links. Shorter vectors count as if filled
    up with zeros. Equal vectors are compared once, however many there are.

    The tables are planned to find ``design_recall`` of the pairs at a cosine of ``least``, however
    many vectors there are, and more of nearer ones. The rotation is learned from ``sample_rows`` vectors; all vectors are indexed.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    usable = F.size(numbers) > 0
    usable &= F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(numbers, lambda x: x != 0)
    every = vectors.select(F.col("vec_id").cast("long"), F.when(usable, numbers).alias("vector"))
    classes = every.where("vector is not null and vec_id is not null").groupBy("vector")
    classes = classes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = write_table(classes, new_path(spark, "distinct_vectors"))

    n, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = F.col("vec_id").alias("component_id")
    if not n:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    picked = classes.orderBy(F.xxhash64("node")).limit(sample_rows).select("vector").collect()
    bits, tables = table_plan(n, least, design_recall)
    rotations = learn_rotations(unit([r.vector for r in picked], width), math.ceil(bits * tables / width))
    powers = 1 << np.arange(bits, dtype=np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                rows = unit(part.column(0).to_pylist(), width)
                signs = (rows @ rotations >= 0)[:, : bits * tables].reshape(len(rows), tables, bits)
                keys = signs @ powers
                packed = [r.tobytes() for r in rows]
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": part.column(1),
                        "copies": part.column(2),
                        "row": pa.array(packed, pa.binary()),
                        "keys": pa.array(keys.tolist(), pa.list_(pa.int64())),
                    }
                )

    coded = write_table(
        classes.mapInArrow(index, "node long, copies long, row binary, keys array<long>"), new_path(spark, "vector_codes")
    )
    buckets = coded.select("node", F.posexplode("keys").alias("table", "key"))
    large = buckets.groupBy("table", "key").count().where(F.col("count") > SLICE)
    large = large.select("table", "key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    members = (
        coded.select("*", F.posexplode("keys").alias("table", "key"))
        .join(large, ["table", "key"], "left")
        .withColumn("slice", F.pmod(F.xxhash64("node"), slices).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .select(
            "table",
            "key",
            F.least("slice", "other").alias("first"),
            F.greatest("slice", "other").alias("second"),
            "slice",
            "node",
            "copies",
            "row",
            "keys",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, columns in whole_groups(batches, 4):
            table, _, first, second, part, nodes, copies, rows, keys = columns
            found: list[tuple[int, int | None, int]] = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)], strict=True):
                if end - start < 2:
                    continue
                own = np.frombuffer(b"".join(rows[start:end])).reshape(end - start, width)
                near = own @ own.T >= least
                np.fill_diagonal(near, False)
                if first[start] != second[start]:
                    near &= part[start:end, None] != part[None, start:end]
                if not near.any():
                    continue
                codes = np.stack(keys[start:end])
                for earlier in range(int(table[start])):  # a pair counts in the first table it shares
                    near &= codes[:, None, earlier] != codes[None, :, earlier]
                counts = near @ copies[start:end]
                at = np.flatnonzero(counts)
                found += zip(nodes[start:end][at].tolist(), [None] * len(at), counts[at].tolist(), strict=True)
                found += [(int(nodes[start + a]), int(nodes[start + b]), 0) for a, b in spanning_links(near)]
            a, b, n_links = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, b, n_links)], ["a", "b", "n"])

    group = ["table", "key", "first", "second"]
    links = members.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long, n long")
    links = write_table(links, new_path(spark, "vector_links"))
    counts = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    reached = components(links.where("b is not null"))
    found = classes.join(counts, "node", "left").join(reached, "node", "left")
    found = found.select(
        "vector",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("lowest"),
    )
    component = F.coalesce("lowest", "vec_id")
    return every.join(found, "vector", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def unit(vectors: list[list[float]], width: int) -> np.ndarray:
    """Vectors scaled to length 1, filled up with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        rows[k, : len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
