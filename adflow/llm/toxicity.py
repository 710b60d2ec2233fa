"""Toxicity scores from weak supervision.

1. Words and word beginnings that are typical of toxic documents are mined from labelled rows.
2. They are dealt to voters: lexicons of words, and patterns of word beginnings. The human label is
   one more voter.
3. A generative model with a hidden class estimates each voter's accuracy and the correlations
   between voters, and gives every row a posterior. Voters that repeat each other count less.
4. A linear classifier over the words and beginnings is trained on the posteriors. It scores all
   documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths in bytes of the word beginnings that can be patterns.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Voters of each kind: features are dealt to them by rank.
LEXICONS, PATTERNS_EACH = 8, 2

_SIGNS_TO_BLANKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> set[bytes]:
    """The distinct lower-cased words, without signs."""
    return set(text.lower().encode().translate(_SIGNS_TO_BLANKS).split())


def features(found: set[bytes]) -> set[bytes]:
    """Words, marked by a blank at their end, and word beginnings."""
    return {w + b" " for w in found}.union(*({w[:k] for w in found if len(w) >= k} for k in BEGINNINGS))


@dataclass
class Model:
    """Weights of a linear classifier over features."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        known, found = self.weights, words(text)
        total = self.bias + sum(known[w] for w in {w + b" " for w in found} & known.keys())
        for k in BEGINNINGS:
            total += sum(known[w] for w in {w[:k] for w in found} & known.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def typical_features(rows: DataFrame, min_documents: int = 3, most: int = 600, lead: int = 3) -> list[bytes]:
    """Features that toxic rows have and others much more seldom, the most common first.

    Toxic documents are told apart by the smallest hash of their words, so that copies of one
    document hardly add to a feature's count.
    """

    def toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if found := words(text or ""):
                    all_features = list(features(found))
                    which = min(map(zlib.crc32, found))
                    yield pa.RecordBatch.from_pydict({"feature": pa.array(all_features, pa.binary()), "document": [which] * len(all_features)})

    listed = rows.where("toxic = 1").select("text").mapInArrow(toxic, "feature binary, document long")
    counts = listed.groupBy("feature").agg(F.countDistinct("document").alias("n")).where(F.col("n") >= min_documents)
    in_toxic = {bytes(f): n for f, n in counts.collect()}

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for feature in features(words(text or "")) & in_toxic.keys():
                    seen[feature] = seen.get(feature, 0) + 1
        yield pa.RecordBatch.from_pydict({"feature": pa.array(seen, pa.binary()), "n": pa.array(seen.values(), pa.int64())})

    counts = rows.where("toxic = 0").select("text").mapInArrow(others, "feature binary, n long").groupBy("feature").agg(F.sum("n"))
    in_others = {bytes(f): n for f, n in counts.collect()}
    typical = [f for f, n in in_toxic.items() if n >= lead * in_others.get(f, 0)]
    return sorted(typical, key=lambda f: (-in_toxic[f], f))[:most]


def posteriors(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of the hidden class for each row of 0/1 votes, by expectation-maximisation.

    A voter's accuracies are how often it votes in each class. Voters are correlated as far as
    their votes still go together inside the classes; a voter weighs the less, the more the others
    repeat it.
    """
    belief = np.clip(votes.mean(axis=1) * 2, 0.02, 0.98) * (votes.sum(axis=1) > 1) + 0.01
    for _ in range(rounds):
        prior = np.clip(belief.mean(), 1e-4, 0.5)
        rate = [(w @ votes + 0.1) / (w.sum() + 1) for w in (1 - belief, belief)]
        rest = votes - belief[:, None] * rate[1] - (1 - belief[:, None]) * rate[0]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        related = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 1)
        weight = 1 / related.sum(axis=0)
        rate = np.clip(rate, 1e-4, 1 - 1e-4)
        odds = votes @ (weight * np.log(rate[1] / rate[0])) + (1 - votes) @ (weight * np.log((1 - rate[1]) / (1 - rate[0])))
        belief = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def fit_linear(has: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method."""
    x = np.hstack([has, np.ones((len(has), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> Model:
    """Learn from labelled documents.

    docs: ``doc_id`` and ``text``; labels: ``doc_id`` and ``toxic`` (0 or 1; others are ignored).
    If more than ``most_rows`` rows have labels, those with the lowest hash of ``doc_id`` are used;
    this bounds what the driver holds. Without toxic rows the model scores all texts alike, low.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    # At most 12 bytes for each of most_rows rows.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    typical = typical_features(rows)
    place = {f: k for k, f in enumerate(typical)}

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has = [[place[f] for f in features(words(t or "")) & place.keys()] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(has, pa.list_(pa.int32())), batch.column(1)], ["has", "toxic"])

    found = rows.mapInArrow(lookup, "has array<int>, toxic int").collect()
    rows.unpersist()
    if not found or not typical:
        return Model({}, -3.0)
    has = np.zeros((len(found), len(typical)))
    for row, r in enumerate(found):
        has[row, r.has] = 1
    dealt: dict[tuple[int, int], list[int]] = {}
    for f, k in place.items():
        kind, each = (0, LEXICONS) if f.endswith(b" ") else (len(f), PATTERNS_EACH)
        turn = sum(len(v) for (group, _), v in dealt.items() if group == kind)
        dealt.setdefault((kind, turn % each), []).append(k)
    votes = [has[:, members].max(axis=1) for members in dealt.values()]
    votes.append(np.array([r.toxic for r in found], float))
    weights, bias = fit_linear(has, posteriors(np.stack(votes, axis=1)))
    return Model(dict(zip(typical, weights.tolist(), strict=True)), bias)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every whole text.

    Null and empty texts get the score of a text without any sign of toxicity. Other columns are
    ignored, whatever their names; rows need not be unique.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
