"""Fingerprints against the shingles themselves."""

import random

from pyspark.sql import functions as F

from adflow.llm import sketches as K


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def kept(found, scale=8):
    hashes = sorted(int(K.shingle_hashes(s.encode().split(), 5)[0]) for s in found)
    return [h for h in hashes if h < 2**64 // scale] or hashes[:1]


def test_fingerprints_likeness_and_merging(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    long = " ".join(rng.choices(words, k=20_000))
    part = " ".join(long.split()[5000:6000])
    half = " ".join(long.split()[:500] + rng.choices(words, k=500))
    texts = [long, part, half, part.upper().replace(" ", "\n\t"), "", None, " \n", "one two", "One  two", "one three"]
    pairs = [(i, a, j, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    df = spark.createDataFrame(pairs, "i int, a string, j int, b string")
    df = K.fingerprints(df.withColumn("text", F.lit(1)), ["a", "b"], keep=["i", "j"])
    rows = df.select("*", K.likeness(F.col("a"), F.col("b")).alias("near"), K.merged(F.col("a"), F.col("b")).alias("both"), K.as_text(F.col("a")).alias("text"))
    for r in rows.collect():
        own, other = shingles(texts[r.i]), shingles(texts[r.j])
        assert [h % 2**64 for h in r.a] == kept(own) and [h % 2**64 for h in r.both] == kept(own | other)
        assert r.text == "".join(f"{h:016x}" for h in kept(own))
        least = min(len(own), len(other))
        assert abs(r.near - (len(own & other) / least if least else len(own) == len(other))) < 0.15
        assert r.near == 1 or own != other


def test_one_hash_in_eight_is_kept():
    words = [f"w{i}".encode() for i in range(80_000)]
    hashes = K.shingle_hashes(words, 5)
    assert len(set(hashes.tolist())) == len(words) - 4
    for eighth in range(8):
        assert abs(sum(hashes >> 61 == eighth) - 10_000) < 500
