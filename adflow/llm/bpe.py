"""Byte-level BPE encoding and decoding.

A group of texts is cut into pieces (words, numbers, signs, white space) and all its pieces are
merged at once. An index maps each pair of neighbouring tokens to every position where it stands.
Active ranks are applied in ascending order, each to all its positions; that updates the lists of
the pairs which the new token forms. Numpy does the work inside the tasks.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that are merged together. It bounds the memory of a task.
GROUP_CHARS = 1_000_000

NO_RANK = 0xFFFF

LETTER, NUMBER, SPACE, SIGN, EDGE = range(5)

_BETWEEN_WORDS = regex.compile(r"(?<=\p{L}) (?=\p{L})")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or another sign."""
    classes = np.full(0x110000, SIGN, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        found = "".join(regex.findall(pattern, everything))
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(code: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Where pieces begin; texts must be parted by a character of class EDGE.

    A piece is a run of letters, of numbers or of other signs, with one blank before it if there
    is one. The rest of a run of white space is a piece. An English ending such as 's or 'll is
    one if its apostrophe follows a letter, a number or white space that isn't a blank.
    """
    last, blank = kind[:-1], code == 0x20
    starts = np.empty(len(code), bool)
    starts[0] = True
    starts[1:] = kind[1:] != last
    # The last character of white space goes to what follows, if that isn't the end of the text.
    ends_space = np.zeros(len(code), bool)
    ends_space[:-1] = (last == SPACE) & (kind[1:] != SPACE) & (kind[1:] != EDGE)
    starts |= ends_space
    joined = np.flatnonzero(ends_space & blank) + 1
    starts[joined] = False
    quote = np.flatnonzero(code == 0x27)
    quote = quote[(quote > 0) & (quote < len(code) - 1)]
    quote = quote[starts[quote]]
    if len(quote):
        one, two = code[quote + 1], code[np.minimum(quote + 2, len(code) - 1)]
        short = np.isin(one, [*b"stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        starts[quote[short | long] + 1] = False
        for whole, size in ((quote[short], 2), (quote[long], 3)):
            rest = whole + size
            starts[rest[rest < len(code)]] = True
    return starts


class Codec:
    """Encodes texts to token ids and back with the vocabulary of one tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab: dict[str, int] = spec["model"]["vocab"]
        letters = byte_letters()
        as_byte = {letter: bytes([b]) for b, letter in letters.items()}
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")")
        texts = {i: b"".join(map(as_byte.__getitem__, t)) for t, i in vocab.items()}
        texts |= {i: t.encode() for t, i in self.special.items()}
        size = max(texts) + 1
        self.token_sizes = np.array([len(texts.get(i, b"")) for i in range(size)], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)

        self.merges: list[tuple[int, int, int]] = []
        # For each token: what may follow it and at which rank, what may lead it and at which rank.
        self.partners: dict[int, tuple[list[int], list[int], list[int], list[int]]] = {}
        byte_of = {token: b for b, token in enumerate(self.byte_ids.tolist())}
        self.first_ranks = np.full((256, 256), NO_RANK, np.uint16)
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            if whole in self.partners or any(t not in byte_of and t not in self.partners for t in (a, b)):
                raise ValueError(f"merge {rank} is out of order: its parts come later, or its token was made before")
            self.merges.append((a, b, whole))
            self.partners[whole] = ([], [], [], [])
            if a in byte_of and b in byte_of:
                self.first_ranks[byte_of[a], byte_of[b]] = rank
            if a in self.partners:
                self.partners[a][0].append(b)
                self.partners[a][1].append(rank)
            if b in self.partners:
                self.partners[b][2].append(a)
                self.partners[b][3].append(rank)
        if len(self.merges) >= NO_RANK:
            raise ValueError("ranks must fit 16 bits")
        self._beside = np.full(size + 1, NO_RANK, np.uint16)

    def _ranks(self, others: np.ndarray, tokens: list[int], ranks: list[int]) -> np.ndarray:
        """The rank of the pair that each of ``others`` forms with the token just made."""
        self._beside[tokens] = ranks
        found = self._beside[others]
        self._beside[tokens] = NO_RANK
        return found

    def merge(self, ids: np.ndarray, first: np.ndarray) -> None:
        """Merge tokens in place; -1 parts pieces, and -2 replaces what a merge has taken.

        first: the rank of each token with the next one. A merge list names a token's parts before
        the token, so a pair with a new token ranks above the merge that made it: each rank needs
        to be applied once.
        """
        after = np.arange(1, len(ids) + 1, dtype=np.int32)
        before = np.arange(-1, len(ids) - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(ranks: np.ndarray, where: np.ndarray | None) -> None:
            """Add positions to the lists of their pairs' ranks."""
            keep = np.flatnonzero(ranks != NO_RANK)
            if not len(keep):
                return
            ranks = ranks[keep]
            where = keep.astype(np.int32) if where is None else where[keep]
            order = np.argsort(ranks, kind="stable")
            ranks, where = ranks[order], where[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                rank = int(ranks[start])
                if rank in places:
                    places[rank].append(where[start:end])
                else:
                    places[rank] = [where[start:end]]
                    heapq.heappush(active, rank)

        note(first, None)
        while active:
            rank = heapq.heappop(active)
            a, b, whole = self.merges[rank]
            lists = places.pop(rank)
            i = lists[0] if len(lists) == 1 else np.concatenate(lists)
            i = i[ids[i] == a]
            i = i[ids[after[i]] == b]  # an earlier merge may have taken one of the two
            if a == b and len(i) > 1:
                i = _apart(np.unique(i), after)
            if not len(i):
                continue
            j = after[i]
            right = after[j]
            ids[i], ids[j] = whole, -2
            after[i], before[right] = right, i
            follow, follow_ranks, lead, lead_ranks = self.partners[whole]
            if follow:
                note(self._ranks(ids[right], follow, follow_ranks), i)
            if lead:
                left = before[i]
                note(self._ranks(ids[left], lead, lead_ranks), left)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; special tokens in a text get their own ids."""
        parts, owners = [], []  # what lies between special tokens
        for k, text in enumerate(texts):
            found = self.special_pattern.split(text) if self.special else [text]
            parts += found
            owners += [k] * len(found)
        plain = ["" if p in self.special else p for p in parts]
        code = np.frombuffer(("\0".join(["", *plain, ""])).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(p) for p in plain], np.int64)
        edges = np.concatenate(([0], np.cumsum(sizes + 1)))
        kind = character_classes()[code]
        kind[edges] = EDGE
        starts = piece_starts(code, kind)
        width = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        at_byte = np.cumsum(width) - width
        letters = np.frombuffer("\0".join(["", *plain, ""]).encode(), np.uint8)
        opens = np.zeros(len(letters), np.int32)
        opens[at_byte[starts]] = 1
        at = np.cumsum(opens) + np.arange(len(letters), dtype=np.int32)
        ids = np.full(int(at[-1]) + 2, -1, np.int32)
        ids[at] = self.byte_ids[letters]
        first = np.full(len(ids), NO_RANK, np.uint16)
        inside = np.flatnonzero(opens[1:] == 0)
        first[at[inside]] = self.first_ranks[letters[inside], letters[inside + 1]]
        at_edge = at[at_byte[edges]]
        ids[at_edge] = -1
        self.merge(ids, first)
        kept = np.flatnonzero(ids >= 0)
        cuts = np.searchsorted(kept, at_edge).tolist()
        ids = ids[kept]
        out: list[list[np.ndarray]] = [[] for _ in texts]
        for part, k, start, end in zip(parts, owners, cuts, cuts[1:], strict=False):
            out[k].append(np.array([self.special[part]], np.int32) if part in self.special else ids[start:end])
        return [x[0] if len(x) == 1 else np.concatenate(x) for x in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        sizes = self.token_sizes[ids]
        shift = self.token_starts[ids] - (np.cumsum(sizes) - sizes)
        letters = self.token_bytes[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)]
        return letters.tobytes().decode("utf-8", "replace")


def _apart(i: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of one token with itself, those that are left when each takes its second half."""
    keep, taken = [], -1
    for first, second in zip(i.tolist(), after[i].tolist(), strict=True):
        if first != taken:
            keep.append(first)
            taken = second
    return np.array(keep, np.int32)


def sections(text: str, most: int = GROUP_CHARS) -> Iterator[str]:
    """Cut a very long text between words, so that its sections encode as the text does."""
    start = 0
    while len(text) - start > most:
        cut = _BETWEEN_WORDS.search(text, start + most)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec for each worker and vocabulary."""
    return Codec(tokenizer_json)


def groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``GROUP_CHARS`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Encode every whole text.

    Returns one row for each input row: ``id_col``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``n_tokens``; with ``decode`` also ``decoded``, the text made from the ids alone.
    A null text counts as empty and has no tokens. Other columns are ignored, whatever their names.
    Rows need not be unique. The tokenizer file is read once and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(spec)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in groups(texts):
                if end - start == 1:
                    ids = [np.concatenate([model.encode([s])[0] for s in sections(texts[start])])]
                else:
                    ids = model.encode(texts[start:end])
                columns = {
                    id_col: batch.column(0).slice(start, end - start),
                    "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                }
                if decode:
                    columns["decoded"] = pa.array([model.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{id_col}` {id_type}, ids binary, n_tokens long" + ", decoded string" * decode
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
