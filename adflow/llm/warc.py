"""WARC archives of captured pages and their merged index.

Archives hold one gzip member for each record, so a record can be read alone. A payload that other
captures have too is stored once, as a response; the others are revisits that refer to it. Reading
an archive gives index lines, which are sorted where they are made: these are the runs. For each
range of URL keys a loser tree merges its part of every run, which gives the capture history of
each URL, in global order.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adflow.llm.shared_files import reading, writing
from adflow.session import new_path, write_table

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes that are read from an archive at once.
CHUNK = 1 << 20
INDEX = "url_key string, captured long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long, length long"


#: The last second that a record's date can name.
LAST_DATE = 253_402_300_799


def record_id(page_id: int | None) -> str:
    return f"urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}"


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), f"Content-Length: {len(block)}".encode()]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str, captured: int, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A page's response, or a revisit that repeats the HTTP header only."""
    # A line break in a URL would end its header.
    url = re.sub(r"[\r\n]+", "", url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers: dict[str, object] = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": datetime.fromtimestamp(captured, UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    if refers_to is None:
        return record(headers, http + payload)
    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(refers_to)}>", "X-Refers-To-Page-ID": refers_to}
    return record(headers, http)


def records(source) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Every record of an open archive: its offset, stored length, headers and block."""
    offset, rest = 0, b""
    while rest or (rest := source.read(CHUNK)):
        unpack, parts, taken = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise ValueError(f"the record at {offset} is cut off")
            parts.append(unpack.decompress(rest))
            taken += len(rest) - len(unpack.unused_data)
            rest = unpack.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, taken, headers, body[: int(headers["Content-Length"])]
        offset += taken


def url_key(url: Column) -> Column:
    """Host with its parts reversed, then port, path and query: a site's pages sort side by side."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#:]*", 0), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#:]*([^#]*)", 1), r"^$", "/")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def write_archives(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write every page as a WARC record; returns the list of archives: ``file``.

    pages needs ``page_id`` (integer, distinct), ``url``, ``captured`` (epoch seconds) and
    ``html``; other columns are ignored, whatever their names. Of pages with equal payloads of at
    least ``min_revisit_bytes`` the one with the largest id is a response, and the others revisit
    it. A null page is an empty payload. A page without an id is always a response. Times before 1970,
    after the year 9999 or missing are taken as the first or last second of that range. The list has one row for each writing task.
    """
    spark = pages.sparkSession
    folder = new_path(spark, "archives")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    given = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.least(F.greatest(F.col("captured").cast("long"), F.lit(0)), F.lit(LAST_DATE)).alias("captured"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    repeated = given.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = write_table(repeated, new_path(spark, "repeated_payloads"))
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        first = next(rows, None)
        if first is None:
            return
        with writing(path) as out:
            out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            out.write(page_record(*first))
            for row in rows:
                out.write(page_record(*row))
        yield pa.RecordBatch.from_pydict({"file": [path]})

    columns = ["page_id", "url", "captured", "payload", "digest"]
    files = given.join(repeated, "digest", "left").select(*columns, refers.alias("refers_to")).mapInArrow(run, "file string")
    return write_table(files, new_path(spark, "archive_list"))


def read_index(files: DataFrame) -> DataFrame:
    """Index lines of all archives, one task for each; digests are checked against the payloads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                lines = []
                with reading(path) as source:
                    for offset, length, headers, block in records(source):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"the record at {offset} of {path} is damaged")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        own, other = headers.get("X-Page-ID"), headers.get("X-Refers-To-Page-ID")
                        captured = int(datetime.fromisoformat(headers["WARC-Date"]).timestamp())
                        lines.append((headers["WARC-Target-URI"], captured, own and int(own), size, digest, headers["WARC-Type"], other and int(other), path, offset, length))
                        if len(lines) == 5_000:
                            yield _lines(lines)
                            lines = []
                yield _lines(lines)

    listed = files.select("file").collect()  # one row for each task that wrote
    spark = files.sparkSession
    if not listed:
        return spark.createDataFrame([], INDEX)
    each = spark.createDataFrame(spark.sparkContext.parallelize(listed, len(listed)), "file string")
    return each.mapInArrow(run, INDEX).withColumn("url_key", url_key(F.col("url_key")))


TYPES = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
NAMES = [column.split()[0] for column in INDEX.split(", ")]


def _lines(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)], NAMES)


def loser_tree(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs: each inner node keeps the loser of its match, the winner moves on."""
    k = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [None if head is None else key(head) for head in heads]
    losers = [-1] * k  # losers[0]: the overall winner

    def beats(a: int, b: int) -> bool:
        """An ended run loses; equal keys go by the number of the run."""
        if a < 0 or b < 0:
            return a < 0  # not yet played
        if keys[a] is None or keys[b] is None:
            return keys[b] is None and (keys[a] is not None or a < b)
        return (keys[a], a) < (keys[b], b)

    def play(run: int) -> None:
        node, winner = (run + k) // 2, run
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for run in reversed(range(k)):
        play(run)
    while k and keys[losers[0]] is not None:
        run = losers[0]
        yield heads[run]
        heads[run] = next(runs[run], None)
        keys[run] = None if heads[run] is None else key(heads[run])
        play(run)


def captures_before(ranged: DataFrame) -> dict[int, tuple[str, int]]:
    """For each range, its first URL key and how many captures of it lie in earlier ranges."""
    sizes = ranged.groupBy("range", "url_key").agg(F.count("*").alias("n")).groupBy("range")
    ends = sizes.agg(F.min(F.struct("url_key", "n")), F.max(F.struct("url_key", "n"))).collect()
    found, url, count = {}, None, 0
    for number, (first, _), (last, n) in sorted(ends):
        count = count if first == url else 0
        found[number] = first, count
        url, count = last, n + (count if last == first else 0)
    return found


def merge_runs(lines: DataFrame) -> DataFrame:
    """All index lines in the order of URL key, capture time and page, with ``capture_no``.

    The result's partitions follow one another in that order, and so do the rows inside them.
    ``capture_no`` counts all captures of one URL key from 1 on. A URL with very many captures is cut
    by capture time, so it needs no task of its own; each part goes on from those before it.
    """
    spark = lines.sparkSession
    order = ["url_key", "captured", "page_id"]
    runs = write_table(lines.withColumn("run", F.spark_partition_id()).sortWithinPartitions(*order), new_path(spark, "index_runs"))
    ranged = runs.repartitionByRange(*order).sortWithinPartitions("run", *order)
    # Stored with its partitions as they are: the bounds of ranges can differ each time they are drawn.
    ranged = ranged.select(*NAMES, "run", F.spark_partition_id().alias("range")).checkpoint()
    before = captures_before(ranged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The parts of the runs that lie in this range, each still in order.
        parts: dict[int, list[pa.RecordBatch]] = {}
        last, count = None, 0
        for batch in batches:
            if batch.num_rows:
                last, count = before[batch.column(len(NAMES) + 1)[0].as_py()]
            numbers = batch.column(len(NAMES)).to_numpy()
            cuts = [0, *((numbers[1:] != numbers[:-1]).nonzero()[0] + 1).tolist(), len(numbers)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end > start:
                    parts.setdefault(int(numbers[start]), []).append(batch.slice(start, end - start).select(NAMES))

        def rows(part: list[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in part:
                for start in range(0, batch.num_rows, 1_000):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, 1_000).columns), strict=True)

        merged, out = loser_tree([rows(parts[k]) for k in sorted(parts)], lambda row: row[:3]), []
        for row in merged:
            count = count + 1 if row[0] == last else 1
            last = row[0]
            out.append((*row, count))
            if len(out) == 5_000:
                yield _numbered(out)
                out = []
        yield _numbered(out)

    return ranged.mapInArrow(run, f"{INDEX}, capture_no long")


def _numbered(rows: list[tuple]) -> pa.RecordBatch:
    lines = _lines([row[:-1] for row in rows])
    return pa.RecordBatch.from_arrays([*lines.columns, pa.array([row[-1] for row in rows], pa.int64())], [*NAMES, "capture_no"])
