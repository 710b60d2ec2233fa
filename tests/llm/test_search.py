"""Ranked search against plain integers over whole texts."""

import math
import random
import re
from collections import Counter

from adflow.llm import search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def ranked_by_hand(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    docs_with = sum(bool(c) for _, c in counts)
    every = sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + (75 * c.total() * docs_with // every if every else 0)
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * docs_with + 2) / (2 * sum(t in o for _, o in counts) + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-score, doc is None, doc or 0))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(best, 1)]
    return sorted(out, key=repr)


def test_ranks_equal_plain_integers(spark, monkeypatch):
    rng = random.Random(2)
    words = ["the", "The", "ÉTÉ", "été", "x1", "cat's", "dog-days", "日本", "a_b", "tail", "rare"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.choice([0, 1, 5, 40, 400]))) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(500, texts[3]), (501, texts[3]), (3, texts[3]), (None, texts[4]), (600, None), (601, "?! \n")]
    items = [(1, "the cat the"), (2, None), (3, "nothing here"), (4, "été ÉTÉ 日本 rare"), (4, "tail"), (None, "dog days a b"), (5, " ".join(words * 9))]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as score")
    q = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id")
    expected = ranked_by_hand(docs, items, 10)
    assert len(expected) > 40
    for tile, block in (((512, 2048), 1000), ((33, 3), 2)):
        monkeypatch.setattr(R, "ITEMS", block)
        assert sorted(map(tuple, R.rank_documents(d.repartition(3), q, tile=tile).collect()), key=repr) == expected
    assert R.rank_documents(d.limit(0), q).isEmpty() and R.rank_documents(d, q.limit(0)).isEmpty()


def test_sums_beyond_float_precision_stay_exact():
    import numpy as np

    weight, impact = (1 << 40) + 1, 999_999
    tile = (np.array([0]), np.array([0]), np.array([weight]))
    impacts = np.zeros((1, R.TERMS))
    impacts[0, 0] = impact
    assert R.tile_scores([tile], 1, impacts)[0, 0] == weight * impact
