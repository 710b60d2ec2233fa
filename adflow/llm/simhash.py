"""Near duplicates by the bit distance of SimHash fingerprints.

Fingerprints within the distance are found by a general pigeonhole rule. The 64 bits are grouped
into parts, correlated bits together. Each part has a threshold of its own, and the thresholds sum
up so that two near fingerprints differ by no more than the threshold in one part at least. Dynamic
programming picks the thresholds with the fewest estimated candidates. Candidates are verified on
all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adflow.llm.components import components
from adflow.session import new_path, write_table

BITS = 64
#: What a key row costs to shuffle, in verified candidate pairs.
KEY_COST = 20
#: In groups beyond this size, reached members leave the search instead of being compared by pairs.
SMALL_GROUP = 64
#: A bucket with more fingerprints than this is compared in blocks of about this size.
BLOCK = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in more than half of the shingles' hashes."""
    words = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 20):
        some = np.unpackbits(hashes[start : start + (1 << 20)].view(np.uint8), bitorder="little")
        ones += some.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every whole text; a text without words, or null, has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or "", shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            fps = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(fps.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    cells = prints.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    both[[r.cell for r in cells]] = [r.n for r in cells]
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to parts of equal size, each bit to where it correlates most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        first = max(left, key=lambda b: related[b, list(left)].sum())
        part = [first]
        left.remove(first)
        while len(part) < size:
            part.append(max(left, key=lambda b: related[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """One threshold for each part, from -1 (unused) on, with the least cost in all.

    costs[i][t + 1] is the cost of part i at threshold t. Two fingerprints within the distance are
    found for sure if the thresholds, each plus 1, sum to the distance plus 1.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for more, extra in enumerate(cost[: distance + 2 - used]):
                option = (so_far + extra, [*chosen, more - 1])
                if option < following.get(used + more, (math.inf, [])):
                    following[used + more] = option
        best = following
    return best[distance + 1][1]


def mask(bits: list[int]) -> int:
    """The signed 64-bit number with these bits."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def probe_masks(prints: DataFrame, distance: int) -> list[int]:
    """Masks such that any two fingerprints within the distance agree under one of them."""
    n, both = bit_statistics(prints)
    parts = correlated_parts(n, both, min(distance + 1, max(2, round(BITS / max(1.0, math.log2(n + 1))))))
    keys = F.explode(F.array(*(_key(i, mask(p)) for i, p in enumerate(parts))))
    groups = prints.select(keys.alias("key")).groupBy("key").count()
    inside = F.sum(F.col("count") * (F.col("count") - 1.0) / 2)
    pairs = dict(groups.groupBy("key.mask").agg(inside).collect())
    share = np.diag(both) / max(n, 1)
    agree = np.clip(share**2 + (1 - share) ** 2, 0.01, 1)
    costs = []
    for i, part in enumerate(parts):
        # Candidates that differ in k bits of the part, from those that differ in none: each bit
        # multiplies by its odds to differ, taken as independent.
        widened = np.array([1.0])
        for b in part:
            widened = np.convolve(widened, [1, (1 - agree[b]) / agree[b]])
        masks = [math.comb(len(part), t) for t in range(min(distance, len(part)) + 1)]
        found = pairs.get(i, 0.0) * np.cumsum(widened)
        costs.append([0.0] + [KEY_COST * n * m + found[t] for t, m in enumerate(masks)])
    out = []
    for part, most in zip(parts, thresholds(costs, distance), strict=True):
        if most >= 0:
            out += [mask([b for b in part if b not in ignored]) for ignored in combinations(part, most)]
    return out


def group_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one group, not every linked pair.

    Members that were reached leave the search, so a dense group costs few comparisons.
    """
    left, out = np.arange(len(prints)), []
    while len(left):
        edge, left = [int(left[0])], left[1:]
        while edge and len(left):
            at = edge.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            found = left[near].tolist()
            out += [(at, other) for other in found]
            edge += found
            left = left[~near]
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The columns of sorted batches, cut so that no group is cut; with where each group starts.

    The first ``n_keys`` columns are the key. Memory holds one batch and one group.
    """
    held: list[list[np.ndarray]] = []  # the last group so far, which may go on

    def ended() -> tuple[np.ndarray, list[np.ndarray]]:
        group = [np.concatenate(parts) for parts in zip(*held, strict=True)]
        held.clear()
        return np.zeros(1, np.int64), group

    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
        if not batch.num_rows:
            continue
        if held and any(held[-1][k][-1] != columns[k][0] for k in range(n_keys)):
            yield ended()
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:n_keys]], axis=0)) + 1
        if held and len(cuts):
            held.append([c[: cuts[0]] for c in columns])
            yield ended()
            columns, cuts = [c[cuts[0] :] for c in columns], cuts[1:] - cuts[0]
        if len(cuts):
            yield np.concatenate(([0], cuts[:-1])), [c[: cuts[-1]] for c in columns]
            columns = [c[cuts[-1] :] for c in columns]
        held.append(columns)
    if held:
        yield ended()


def links_in_groups(starts: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links inside groups of neighbouring rows, as pairs of row numbers."""
    sizes = np.diff(np.append(starts, len(prints)))
    two = starts[sizes == 2]
    out = [np.stack([two, two + 1], axis=1)[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]]
    # Most small groups have no link. Those that have one are found by comparing rows of a group
    # at each distance from each other, for all groups at once.
    small = (sizes > 2) & (sizes <= SMALL_GROUP)
    rows = np.flatnonzero(np.repeat(small, sizes))
    group = np.repeat(np.arange(len(starts)), np.where(small, sizes, 0))
    linked = set(np.flatnonzero(sizes > SMALL_GROUP).tolist())
    for gap in range(1, int(sizes[small].max(initial=1))):
        same = np.flatnonzero(group[gap:] == group[:-gap])
        near = np.bitwise_count(prints[rows[same]] ^ prints[rows[same + gap]]) <= distance
        linked.update(group[same[near]].tolist())
    for g in sorted(linked):
        start = int(starts[g])
        if found := group_links(prints[start : start + int(sizes[g])], distance):
            out.append(np.array(found) + start)
    return np.concatenate(out)


def near_links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all fingerprints within the distance.

    prints: distinct ``fp`` with a ``node`` each. Fingerprints that agree under a mask are one
    bucket. A task compares a bucket of up to ``block`` fingerprints at once. Larger ones are cut
    into blocks, and every two blocks of a bucket meet in a task of their own.
    """
    masks = probe_masks(prints, distance)
    keys = F.array(*(_key(i, m) for i, m in enumerate(masks)))
    keyed = prints.select(F.explode(keys).alias("key"), "fp", "node").select("key.mask", "key.bits", "fp", "node")
    bucket = ["mask", "bits"]
    large = keyed.groupBy(*bucket).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    large = write_table(large, new_path(prints.sparkSession, "large_buckets"))

    blocks = F.coalesce("blocks", F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fp"), blocks)
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    placed = keyed.join(large, bucket, "left").select(*bucket, F.explode(meetings).alias("meeting"), "fp", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, (_, _, _, fps, nodes) in whole_groups(batches, 3):
            found = links_in_groups(starts, fps.astype(np.int64).view(np.uint64), distance)
            yield pa.RecordBatch.from_pydict({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    order = [*bucket, "meeting"]
    return placed.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long").distinct()


def _key(number: int, bits: int) -> Column:
    return F.struct(F.lit(number).alias("mask"), F.col("fp").bitwiseAND(F.lit(bits)).alias("bits"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits or less.

    docs needs ``doc_id`` (integer) and ``text``; other columns are ignored, whatever their names.
    Returns one row for each document: ``doc_id``, ``fp`` and ``component_id``, the smallest
    ``doc_id`` that links reach, its own included. Texts without words, and null ones, have
    fingerprint 0 and are linked like others. Rows with equal fingerprints are one node, however
    many there are. A null ``doc_id`` gets the component of its group, null if that has no id.
    """
    spark = docs.sparkSession
    every = write_table(fingerprints(docs, shingle), new_path(spark, "fingerprints"))
    prints = every.groupBy("fp").agg(F.min("doc_id").alias("node"))
    prints = write_table(prints, new_path(spark, "distinct_fingerprints"))
    reached = components(near_links(prints, distance))
    found = prints.join(reached, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return every.join(found, "fp").select("doc_id", "fp", "component_id")
