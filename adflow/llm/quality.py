"""Quality rules for documents: per-text rules and lines that many documents share.

Lines are normalised and hashed. For each source, a line's distinct documents are counted. Lines
above the limit are boilerplate and are taken off; a document of which too little is left is
rejected. Exact copies of one document count as one: a line's documents are told apart by the words
of their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adflow.session import new_path, write_table

WINDOW = 8
WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Odd multipliers that mix the hashes of the words of a window.
MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WINDOW + 1)], np.uint64)


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that stand in the text twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[k : k + n] * MIX[k] for k in range(WINDOW))
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, np.int32)
    found = np.flatnonzero(np.isin(windows, twice))
    np.add.at(steps, found, 1)
    np.add.at(steps, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def words_hash(words: list[bytes]) -> int:
    """A signed hash of words, whatever their case and the white space between them."""
    return xxhash.xxh64_intdigest(b" ".join(words).lower()) - (1 << 63)


def measure(text: str) -> tuple[int, int, int, int, int, int, list[dict]]:
    """Words, their code points, symbols, repeated lines, repeated window words, a hash, and the lines.

    The hash is that of all lower-cased words. A line has the hash of its own and their number.
    """
    words: list[bytes] = []
    spans: list[tuple[int, int]] = []
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        own = line.encode().split()
        if not own:
            continue
        repeated += line in seen
        seen.add(line)
        spans.append((len(words), len(words) + len(own)))
        words += own
    lines = {}
    for start, end in spans:
        line = words_hash(words[start:end])
        if line in lines:
            lines[line]["words"] += end - start
        else:
            lines[line] = {"line": line, "words": end - start}
    characters = len(text) - sum(map(text.count, WHITE))
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), characters, symbols, repeated, repeated_window_words(words), words_hash(words), list(lines.values())


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))


def judge_documents(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_line_documents: int = 50,
    min_left_percent: int = 20,
) -> DataFrame:
    """Measure every whole text and say which documents to keep.

    docs needs ``doc_id``, ``source`` (the host) and ``text``; other columns are ignored, whatever
    their names. Returns one row for each document: ``doc_id``, the measures, ``base_failed`` (too
    few words, or too many in repeated windows), ``left_words`` (outside lines that more than
    ``max_line_documents`` different documents of the source share) and ``kept``. Rejected are documents
    that fail and those with less than ``min_left_percent`` of their words left. A null text has no
    words and fails. Rows with no source form one source. Repeated rows get equal verdicts.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = list(zip(*(measure(t or "") for t in part.column(2).to_pylist()), strict=True))
                columns = [*part.columns[:2], *(pa.array(c, pa.int64()) for c in found[:-1]), pa.array(found[-1], LINES)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", *MEASURES, "content", "lines"])

    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source")
    given = docs.select(F.col("doc_id").cast("long"), source, F.col("text").cast("string"))
    schema = f"doc_id long, source string, {', '.join(f'{m} long' for m in MEASURES)}, content long, lines array<struct<line:long,words:long>>"
    measured = given.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    measured = write_table(measured, new_path(spark, "measured_documents"))

    lines = measured.select("row", "content", F.xxhash64("source").alias("host"), F.explode("lines").alias("l"))
    lines = lines.select("row", "content", "host", "l.*")
    shared = lines.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"))
    shared = write_table(shared.where(F.col("documents") > max_line_documents).select("host", "line"), new_path(spark, "shared_lines"))
    off = lines.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("off"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("off", F.lit(0))
    return measured.join(off, "row", "left").select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        left.alias("left_words"),
        (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
    )
