"""Periodic runs of words: a phrase that follows itself again and again.

Each text's suffixes are sorted (suffix array), and neighbours' common prefixes give the intervals of
suffixes that start alike. A phrase of d words stands twice in a row, and not a word longer, exactly
where two suffixes d words apart first differ after d words. So for each split of an interval of depth
d, the suffixes on its smaller side look d words ahead and back, and ask by their rank whether that
suffix is on the other side. Every run ends with one such square; it is turned back to the run's first
word. No tree is built, and no two positions are compared that don't share a prefix.

Texts are sorted many at a time, each among its own suffixes only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are sorted at once, and suffixes that look for squares at once. A longer text is sorted
#: alone: memory follows the longest text, with about 100 bytes for each of its words.
BLOCK = 300_000


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffixes in order, each one's place, and ranks by their first 1, 2, 4, ... words.

    words: codes that differ between texts, so that suffixes are sorted by text first. ends: where the
    text of each word ends. Each step sorts only the suffixes that still share their rank.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank, slots, width, levels = np.empty(n + 1, np.int64), np.arange(n), 1, []
    rank[n] = -1
    keys = words[order]
    while True:
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        rank[order[slots]] = starts
        alone = first & np.concatenate((first[1:], [True]))
        slots = slots[~alone]
        if not len(slots):
            return order, rank, levels
        levels.append((width, rank.astype(np.int32)))
        open_ = order[slots]
        after = np.minimum(open_ + width, n)
        keys = rank[open_] * (n + 1) + np.where(after < ends[open_], rank[after] + 1, 0)
        turn = np.argsort(keys, kind="stable")
        order[slots], keys, width = open_[turn], keys[turn], 2 * width


def common_words(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two different suffixes of one text share from their start."""
    shared = np.zeros(len(a), np.int64)
    for width, rank in reversed(levels):
        shared[rank[a + shared] == rank[b + shared]] += width
    return shared


def nearest_lower(depth: np.ndarray, equal: bool) -> np.ndarray:
    """For each place the nearest one before it whose depth is lower (or ``equal``); place 0 has depth 0.

    All places jump at once. What a jump skips is as deep as its start, so jumps may be joined.
    """
    at = np.maximum(np.arange(len(depth)) - 1, 0)
    open_ = np.flatnonzero(depth > 0)
    while len(open_):
        other, own = depth[at[open_]], depth[open_]
        open_ = open_[(other > own) if equal else (other >= own)]
        at[open_] = at[at[open_]]
    return at


def squares(order: np.ndarray, rank: np.ndarray, depth: np.ndarray, longest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and phrase lengths of the squares that end where their run ends.

    depth: words that the suffix at a place shares with the one before. longest: for each place, the
    longest phrase to look for.
    """
    n = len(order)
    left = nearest_lower(depth, equal=False)
    right = n - nearest_lower(np.append(depth[1:], 0)[::-1], equal=True)[::-1] - 1
    right = np.append(0, right[:-1]) + 1
    splits = np.flatnonzero((depth > 0) & (depth <= longest))
    before, after = splits - left[splits], right[splits] - splits
    sizes = np.minimum(before, after)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(splits):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK, "right")))
        some, size = splits[start:stop], sizes[start:stop]
        smaller_first = before[start:stop] <= after[start:stop]
        low = np.where(smaller_first, left[some], some)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        suffix = order[np.repeat(low, size) + inside]
        length = np.repeat(depth[some], size)
        other_low = np.repeat(np.where(smaller_first, some, left[some]), size)
        other_high = np.repeat(np.where(smaller_first, right[some], some), size)
        for first, second in ((suffix, suffix + length), (suffix - length, suffix)):
            partner = second if first is suffix else first
            valid = (partner >= 0) & (partner < n)
            place = rank[np.where(valid, partner, n)]
            found = valid & (place >= other_low) & (place < other_high)
            yield first[found], length[found]
        start = stop


def runs_of_block(texts: list[list[bytes]], min_length: int, min_copies: int) -> list[list[tuple[int, int, int]]]:
    """For each text its runs: start, length and period in words, by start, then period."""
    sizes = np.array([len(t) for t in texts])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    n = int(sizes.sum())
    if n < 2:
        return found
    codes: dict[bytes, int] = {}
    words = np.fromiter((codes.setdefault(w, len(codes)) for t in texts for w in t), np.int64, n)
    text = np.repeat(np.arange(len(texts)), sizes)
    ends = np.cumsum(sizes)
    order, rank, levels = sorted_suffixes(words + text * len(codes), ends[text])
    if not levels:
        return found
    depth = np.zeros(n, np.int64)
    near = np.flatnonzero(levels[0][1][order[1:]] == levels[0][1][order[:-1]]) + 1
    depth[near] = common_words(levels, order[near - 1], order[near])
    longest = sizes[text[order]] // min_copies
    begins = (ends - sizes)[text]
    long = [np.empty((2, 0), np.int64)]
    for start, period in squares(order, rank, depth, longest):
        # The run reaches its least length if that many words before its end repeat too.
        end, least = start + 2 * period, np.maximum(min_length, min_copies * period)
        inside = np.flatnonzero(end - least >= begins[start])
        end, period, least = end[inside], period[inside], least[inside]
        repeats = common_words(levels, end - least, end - least + period) >= least - period
        long.append(np.stack([end, period])[:, repeats])
    last, kept = -1, []
    for end, period in np.unique(np.concatenate(long, axis=1), axis=1).T.tolist():
        if end != last:
            last, kept = end, []
        # A multiple of a period that fits into its run is the same run once more.
        if any(period % p == 0 and first + period + p <= end for first, p in kept):
            continue
        start = int(begins[end - 1])
        first = turned_back(words, end - min_copies * period, period, start) if end - min_copies * period > start else start
        kept.append((first, period))
        found[int(text[end - 1])].append((first - start, end - first, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def turned_back(words: np.ndarray, first: int, period: int, start: int) -> int:
    """The first word of the run that holds ``first``, in steps that double."""
    step = 16
    while first > start:
        low = max(start, first - step)
        other = np.flatnonzero(words[low:first] != words[low + period : first + period])
        if len(other):
            return low + int(other[-1]) + 1
        first, step = low, 2 * step
    return first


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without any that a run holds after its first period, joined by spaces."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, min_length: int = 6, min_copies: int = 4) -> DataFrame:
    """Find every run of repeated phrases in every whole text, and the text without the repeats.

    docs needs ``doc_id`` (integer) and ``text``; other columns are ignored, whatever their names. A
    run is a longest stretch of words in which each equals the one a period later, ``min_copies``
    periods and ``min_length`` words long at least. Returns one row for each row of docs: ``doc_id``,
    ``n_words``, ``runs`` (start, length and smallest period in words, by start, then period) and
    ``collapsed``, the words outside all repeats, joined by single spaces. Words are parted by ASCII
    white space. A null or empty text has no words and no runs. Repeated rows get equal results.
    """

    def blocks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
        block, size = [], 0
        for text in texts:
            words = (text or "").encode().split()
            if block and size + len(words) > BLOCK:
                yield block
                block, size = [], 0
            block.append(words)
            size += len(words)
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1).to_pylist()):
                runs = runs_of_block(block, min_length, min_copies)
                rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(block)), pa.array(map(len, block), pa.int64()), pa.array(rows, RUNS),
                        pa.array([collapsed(w, r).decode() for w, r in zip(block, runs, strict=True)], pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )
                done += len(block)

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
