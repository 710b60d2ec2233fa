"""Groups, mixes, shards and archives, against plain versions. All rows are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adflow.llm import embeddings, mixing, sharding, simhash, warc
from adflow.llm.components import components


def lowest(nodes, links):
    """The smallest node that each reaches."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)]
    links += [(500, k) for k in range(501, 560)] + [(None, 3), (4, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == lowest({n for link in real for n in link}, real)


@pytest.mark.parametrize("block", [simhash.BLOCK, 7])
def test_near_links_lose_no_connection(spark, block):
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 400:
        base = rng.choice(sorted(prints)) if rng.random() < 0.6 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 4)):
            base ^= 1 << rng.randrange(64)
        prints.add(base)
    listed = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in listed]
    df = spark.createDataFrame([(p, k) for k, p in enumerate(signed)], "fp long, node long")
    found = [(r.a, r.b) for r in simhash.near_links(df, 3, block).collect()]
    near = [(a, b) for a in range(len(listed)) for b in range(a) if (listed[a] ^ listed[b]).bit_count() <= 3]
    assert lowest(range(400), found) == lowest(range(400), near)
    assert all((listed[a] ^ listed[b]).bit_count() <= 3 for a, b in found)


def test_thresholds_add_up():
    chosen = simhash.thresholds([[0, 5, 9, 20, 40], [0, 1, 2, 3, 50], [0, 9, 9, 9, 9]], 3)
    assert sum(t + 1 for t in chosen) == 4 and chosen == [0, 2, -1]


def test_near_duplicate_documents(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, None), (8, ""), (2, "other text here"), (5, text), (None, text)]
    got = simhash.near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fp int")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter({(5, 3): 2, (3, 3): 1, (9, 3): 1, (7, 7): 1, (8, 7): 1, (2, 2): 1, (None, 3): 1})


@pytest.fixture
def docs(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["b", "a", None, "", "c", "c", "c"]), " ".join(["x"] * rng.randint(0, 90)) or None, 1) for k in range(500)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int")


def test_mix_comes_near_its_targets(docs):
    got = mixing.mix_sources(docs, [5.0, 2.0, 1.0], block=4).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
        assert r.taken <= 2 * r.size
    assert len(got) == 500 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 4 for s, t in target.items())
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), [5.0, 2.0, 1.0], block=4).collect())
    assert mixing.mix_sources(docs.limit(0), [1.0]).count() == 0


def test_quotas_are_sainte_lague_seats(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 160.0, "d": 70.0, "e": 3.0}
    df = spark.createDataFrame([(s, 1000, t) for s, t in targets.items()], "source string, source_size long, target double")
    bounds = {r.source: r.bounds for r in mixing.shard_quotas(df, shards=4, block=10).collect()}
    for shard in range(1, 5):
        # Ties go to the source that comes first.
        quotients = sorted((-t / (2 * k + 1), s) for s, t in targets.items() for k in range(100))
        seats = Counter(s for _, s in quotients[: 100 * shard // 4])
        assert {s: b[shard] // 10 for s, b in bounds.items()} == {s: seats[s] for s in targets}


def test_shards_hold_the_mixture(docs):
    got = sharding.interleaved_shards(docs, shards=8).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    slots, mix = {}, Counter()
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        mix[r.shard, source[r.doc_id]] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(got) == 500
    for s, n in Counter(source.values()).items():
        assert all(abs(mix[k, s] - n / 8) <= 2 for k in range(8))
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0


def test_archives_and_their_history(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://b.com/x", long), (2, "https://www.a.com", long), (3, "http://a.com/", "short"), (4, "http://a.com/", "short"), (5, None, None), (6, "u\r\nv", long)]
    pages = spark.createDataFrame([(*r, 100 - r[0], "x") for r in rows], "page_id long, url string, html string, captured long, digest string")
    got = warc.merge_runs(warc.read_index(warc.write_archives(pages.repartition(3)))).collect()
    assert [(r.url_key, r.captured) for r in got] == sorted((r.url_key, r.captured) for r in got)
    by = {r.page_id: r for r in got}
    assert {k: r.refers_to for k, r in by.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    for page_id, _, text in rows:
        data = (text or "").encode()
        assert (by[page_id].payload_bytes, by[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert warc.merge_runs(warc.read_index(warc.write_archives(pages.limit(0)))).count() == 0


def test_archives_take_any_id_and_time(spark):
    text = "<p>same</p>" * 200
    rows = [(None, text, None), (None, text, -5), (2**62, text, 2**60), (-7, text, 3), (8, None, 4)]
    pages = spark.createDataFrame(rows, "page_id long, html string, captured long").selectExpr("*", "'http://a.com/' as url")
    got = warc.merge_runs(warc.read_index(warc.write_archives(pages))).collect()
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.captured) for r in got), key=repr)
    last = 253_402_300_799
    assert found == sorted(
        [(None, "response", None, 0), (None, "response", None, 0), (2**62, "response", None, last), (-7, "revisit", 2**62, 3), (8, "response", None, 4)], key=repr
    )


def test_captures_are_numbered_across_partitions(spark):
    rows = [(k, "http://a.com/" + ("hot" if k % 10 else f"{k}"), "x", k) for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured long").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = warc.merge_runs(warc.read_index(warc.write_archives(pages)))
        got = merged.withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = [r for r in got if r.url_key.endswith("hot")]
    assert len({r.part for r in hot}) > 2 and [r.capture_no for r in hot] == list(range(1, 361))
    assert [r.capture_no for r in got if r not in hot] == [1] * 40


@pytest.mark.parametrize("k", [0, 1, 2, 5, 8])
def test_loser_tree(k):
    rng = random.Random(k)
    runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(30))) for _ in range(k)]
    assert list(warc.loser_tree([iter(r) for r in runs], lambda x: x)) == sorted(x for r in runs for x in r)


def test_near_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SLICE", 20)  # so that the large group is cut into slices
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    x = np.vstack([base[rng.integers(30, size=300)], np.repeat(base[:1], 60, axis=0)]) + rng.standard_normal((360, 16)) * 0.05
    x[1] = x[2]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None, *[1.0] * 15])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[k].n_links for k in range(360)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum()
    low = lowest(range(360), list(zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True)))
    assert [got[k].component_id for k in range(360)] == [low[k] for k in range(360)]
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(900, 905))


def test_pairs_just_above_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(2)
    a, b = rng.standard_normal((2, 4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    x = np.vstack([a, 0.905 * a + np.sqrt(1 - 0.905**2) * b])  # each has one other at a cosine of 0.905
    df = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    assert embeddings.near_vectors(df, least=0.9).where("n_links = 1").count() >= 0.98 * len(x)


def test_pipeline_stages_take_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.union(docs.limit(5)).union(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumn("size", F.lit("x")).withColumn("score", F.lit(1))
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, given, odd)
            assert out.columns == docs.columns, name
            assert (out.count() > 0) == (given is docs), name
