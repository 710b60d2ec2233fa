"""Runs of repeated phrases against a search that tries every period."""

import random

from adflow.llm import runs as R


def runs_by_hand(words, min_length=6, min_copies=4):
    n, found = len(words), {}
    for p in range(1, n):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(min_length, min_copies * p):
                    found.setdefault((start, length), p)
                start = i + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_texts(seed=7):
    """Texts with phrases repeated on purpose, in a small alphabet so that many runs meet."""
    rng = random.Random(seed)
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 60):
            phrase = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
            words += phrase * rng.choice([1, 1, 2, 4, 5, 9]) + phrase[: rng.randint(0, len(phrase))]
        yield words


def test_runs_equal_those_of_every_period():
    texts = [*made_up_texts(), [], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 300 + ["c"] + ["a", "b"] * 4]
    found = R.runs_of_block([[w.encode() for w in t] for t in texts], 6, 4)
    assert found == [runs_by_hand(t) for t in texts]
    assert sum(map(len, found)) > 400


def test_blocks_do_not_change_runs(monkeypatch):
    texts = [[w.encode() for w in t] for t in made_up_texts(8)]
    whole = R.runs_of_block(texts, 6, 4)
    monkeypatch.setattr(R, "BLOCK", 5)
    assert R.runs_of_block(texts, 6, 4) == whole == [R.runs_of_block([t], 6, 4)[0] for t in texts]


def test_a_long_text_of_one_word():
    assert R.runs_of_block([[b"a"] * 400_000, [b"b", b"a"] * 3], 6, 4) == [[(0, 400_000, 1)], []]


def test_texts_of_a_table(spark):
    shout = "buy\tnow " * 5 + "or\nnever"
    rows = [(1, shout, "x"), (2, None, None), (3, "", "x"), (4, " \n ", "x"), (1, shout, "x"), (None, "é " * 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in R.periodic_runs(docs).collect())
    shouted = (1, 12, [(0, 10, 2)], "buy now or never")
    assert got == [(0, 7, [(0, 7, 1)], "é"), shouted, shouted, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], "")]
    assert R.periodic_runs(docs.limit(0)).count() == 0
