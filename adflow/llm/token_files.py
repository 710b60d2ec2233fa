"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames, closed by a seek table in a skippable frame, as
the public seekable format lays down: for each frame its compressed size, its size and the low 32
bits of the XXH64 of its content. Any zstandard tool can unpack such a file. A reader fetches the
table from the file's end and then unpacks only the frames that hold the documents it wants.

All frames but the last hold token ids, document after document. The last one is the index: each
document's id and where its tokens end, counted in tokens from the file's start.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.shared_files import reading, writing
from adflow.session import new_path

# The seekable format: magic numbers of the skippable frame and of its end, and its descriptor
# byte, whose highest bit says that the table has checksums.
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")

#: Tokens in a frame: what a reader unpacks at least for one document.
FRAME_TOKENS = 1 << 17
#: Words whose ids a worker remembers. It bounds memory only.
REMEMBERED_WORDS = 1_000_000
#: Words of text that are encoded together.
GROUP_WORDS = 500_000


class TokenFileWriter:
    """Writes documents' token ids to an open stream; memory holds one frame and the index."""

    def __init__(self, out, dtype: str = "<u2", frame_tokens: int = FRAME_TOKENS) -> None:
        self.out, self.dtype, self.frame_tokens = out, np.dtype(dtype), frame_tokens
        self.table: list[tuple[int, int, int]] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_tokens = 0
        self.doc_ids: list[int] = []
        self.ends: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.ends.append(self.n_tokens)
        if self.n_waiting >= self.frame_tokens:
            self._flush()

    def _flush(self) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0)
        if len(ids) and ids.max() > np.iinfo(self.dtype).max:
            raise ValueError(f"a token id doesn't fit {self.dtype}")
        for start in range(0, len(ids), self.frame_tokens):
            self._frame(ids[start : start + self.frame_tokens].astype(self.dtype).tobytes())
        self.waiting, self.n_waiting = [], 0

    def _frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        self._flush()
        head = struct.pack("<BQ", self.dtype.itemsize, len(self.doc_ids))
        self._frame(head + np.array(self.doc_ids, "<i8").tobytes() + np.array(self.ends, "<i8").tobytes())
        body = b"".join(ENTRY.pack(*entry) for entry in self.table)
        body += FOOTER.pack(len(self.table), WITH_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)


#: Stands for a null document id in a file's index.
NO_ID = -(1 << 63)


class TokenFileReader:
    """Reads documents from an open seekable file and checks every frame that it unpacks."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        n, _, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        table = self._at(size - FOOTER.size - n * ENTRY.size, n * ENTRY.size)
        self.table = np.array(list(ENTRY.iter_unpack(table)), np.int64).reshape(-1, 3)
        self.offsets = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        index = self._frame(n - 1)
        width, count = struct.unpack_from("<BQ", index)
        self.dtype = np.dtype(f"<u{width}")
        self.doc_ids, self.ends = np.frombuffer(index, "<i8", offset=9).reshape(2, count)
        self.frame_ends = np.cumsum(self.table[:-1, 1]) // width
        self.unpacked: tuple[int, np.ndarray] | None = None

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = self.table[k].tolist()
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[k]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def _tokens(self, k: int) -> np.ndarray:
        if self.unpacked is None or self.unpacked[0] != k:
            self.unpacked = k, np.frombuffer(self._frame(k), self.dtype)
        return self.unpacked[1]

    def at(self, place: int) -> np.ndarray:
        """The ids of the document at a place in the file; unpacks only the frames it lies in."""
        start, end = int(self.ends[place - 1]) if place else 0, int(self.ends[place])
        parts, k = [], int(np.searchsorted(self.frame_ends, start, side="right"))
        while start < end:
            first = int(self.frame_ends[k - 1]) if k else 0
            stop = min(end, int(self.frame_ends[k]))
            parts.append(self._tokens(k)[start - first : stop - first])
            start, k = stop, k + 1
        return np.concatenate(parts) if parts else np.empty(0, self.dtype)

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document with this id; files are in ascending order of it."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.at(k) for k in range(first, last)]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        for place, doc_id in enumerate(self.doc_ids.tolist()):
            yield None if doc_id == NO_ID else doc_id, self.at(place)


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose pieces never span white space.

    Each worker asks the tokenizer once for each distinct word. Words of letters alone are asked for
    many at a time: the tokenizer marks the last token of each, which tells them apart again.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocab = self.tokenizer.get_vocab()
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ask(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _ask_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words that consist of letters."""
        out = []
        for start in range(0, len(words), 1000):
            some = words[start : start + 1000]
            packed = self._ask([" ".join(some)])[0]
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(packed, "<u4")]) + 1) * 4
            if len(ends) != len(some):  # a letter that normalises to a letter and a mark
                out += self._ask(some)
                continue
            cuts = [0, *ends.tolist()]
            out += [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return out

    def _learn(self, new: set[bytes]) -> None:
        """Remember the ids of new words; a word before a stop or comma is learned without it."""
        letters, others, closed = set(), [], []
        for word in new:
            text = word.decode()
            if text.isalpha():
                letters.add(word)
            elif text[-1] in ".," and text[:-1].isalpha() and text[-2] < "\u0100":  # no mark will end it
                closed.append(word)
                if word[:-1] not in self.known:
                    letters.add(word[:-1])
            else:
                others.append(word)
        asked = list(letters)
        self.known.update(zip(asked, self._ask_letters([w.decode() for w in asked]), strict=True))
        self.known.update(zip(others, self._ask([w.decode() for w in others]), strict=True))
        signs = dict(zip(b".,", self._ask([".", ","]), strict=True))
        self.known.update((word, self.known[word[:-1]] + signs[word[-1]]) for word in closed)

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        # Special tokens, which "<|" may begin, are the only words whose case matters.
        cut = [(text.encode() if "<|" in text else text.encode().lower()).split() for text in texts]
        known = self.known
        new = set().union(*cut).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set().union(*cut)
        self._learn(new)
        end = np.array([end_id], "<u4").tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, words), end]), "<u4") for words in cut]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of rows, about ``GROUP_WORDS`` words at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1]) // 6
            if size >= GROUP_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, frame_tokens: int = FRAME_TOKENS
) -> DataFrame:
    """Encode all documents and write them in ascending order of ``doc_id``, each closed by ``end_id``.

    docs needs ``doc_id`` (integer) and ``text``; other columns are ignored, whatever their names.
    A null text counts as empty and holds ``end_id`` alone. A null id comes first; rows with equal
    ids follow one another, by text. Returns the list of files in order: ``file_no``, ``path``,
    ``start`` (tokens in the files before) and ``n_tokens``. It has a row for each task that
    wrote, so the driver may hold it; an empty table gives no file.
    """
    spark = docs.sparkSession
    folder = folder or new_path(spark, "token_files")
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no = TaskContext.get().partitionId()
        path, writer = f"{folder}/tokens-{no:06d}.zst", None
        groups = _grouped(batches)
        first = next(groups, None)
        if first is None:
            return
        with writing(path) as out:
            writer = TokenFileWriter(out, frame_tokens=frame_tokens)
            while first is not None:
                for doc_id, ids in zip(first[0], word_encoder(spec).encode(first[1], end_id), strict=True):
                    writer.add(doc_id, ids)
                first = next(groups, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file_no": [no], "path": [path], "n_tokens": [writer.n_tokens]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    rows, start = [], 0
    for r in sorted(ordered.mapInArrow(run, "file_no long, path string, n_tokens long").collect()):
        rows.append((r.file_no, r.path, start, r.n_tokens))
        start += r.n_tokens
    return spark.createDataFrame(rows, "file_no long, path string, start long, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write_token_files`` lists, one task for each file.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with reading(path) as source:
                    file = TokenFileReader(source)
                    rows = []
                    for doc_id, ids in file:
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _records(rows)
                            rows = []
                    yield _records(rows)

    spark: SparkSession = files.sparkSession
    listed = files.select("path", "start").collect()
    if not listed:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    each = spark.createDataFrame(spark.sparkContext.parallelize(listed, len(listed)), "path string, start long")
    return each.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
