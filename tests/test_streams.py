import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from adflow.operators import state as S
from adflow.plans import auctions, event_jobs, state_jobs
from adflow.schemas import AUCTION_EVENT_COLUMNS
from adflow.sources.tables import read_table
from adflow.plans.common import offers
from adflow.streaming.auction_stream import run_auction_stream
from adflow.streaming.closed_loop import run_closed_loop
from adflow.streaming.counters import counter_history, current_counters, run_counters
from adflow.streaming.impressions import run_impression_stream
from adflow.streaming.sources import topic_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_impression_stream_equals_batch_across_batches_and_restart(spark, sf01):
    log = read_table(spark, sf01, "impression_log")
    landing = tempfile.mkdtemp(prefix="adflow-topic-")
    # Land the topic as four files in arrival order, two of them before a restart.
    ordered = log.withColumn("_part", F.ntile(4).over(Window.orderBy("ingest_ms", "ingest_seq")))
    parts = [ordered.filter(F.col("_part") == i).drop("_part") for i in range(1, 5)]
    root = tempfile.mkdtemp(prefix="adflow-state-")
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.parquet(f"{landing}/part{i}")
    src = f"{landing}/part*"
    def stream():
        return topic_stream(spark, log.schema, src, max_files_per_trigger=1)

    run_impression_stream(stream(), root, f"{root}/_ck")
    for i, p in enumerate(parts[2:], start=2):
        p.coalesce(1).write.parquet(f"{landing}/part{i}")
    sink = run_impression_stream(stream(), root, f"{root}/_ck")
    cols = ["user_id", "campaign_id", "window_end_ms", "category", "count"]
    assert _same(sink.windows(spark).select(*cols), S.impression_window_counts(log).select(*cols))


def changes_by_hand(windows, latest, ttl=86_400_000):
    """Every change of each counter, from all its windows in order."""
    out, counters = set(), {}
    for user, campaign, end, n in sorted(windows, key=lambda w: w[2]):
        count, last = counters.get((user, campaign), (0, end))
        if end - last > ttl:
            out.add((user, campaign, last + ttl, "expired", 0))
            count = 0
        counters[user, campaign] = count + n, end
        out.add((user, campaign, end, "set", count + n))
    return out | {(*key, last + ttl, "expired", 0) for key, (_, last) in counters.items() if last + ttl < latest}


def test_counters_follow_the_stream_across_restarts(spark, sf01):
    log = read_table(spark, sf01, "impression_log")
    # More lateness than the log has: every ninth record comes with a later file.
    place = F.ntile(3).over(Window.orderBy("ingest_ms", "ingest_seq")) + (F.col("ingest_seq") % 9 == 0).cast("int")
    landing, root = tempfile.mkdtemp(prefix="adflow-topic-"), tempfile.mkdtemp(prefix="adflow-state-")
    placed = log.withColumn("part", place)
    for parts in ([1, 2], [3], [4]):
        for i in parts:
            placed.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{landing}/part{i}")
        stream = topic_stream(spark, log.schema, f"{landing}/part*", max_files_per_trigger=1)
        sink = run_impression_stream(stream, root, f"{root}/_ck")
        run_counters(spark, root, f"{root}/_counters")
    changes = counter_history(spark, root)
    windows = sink.windows(spark)
    rows = [(r.user_id, r.campaign_id, r.window_end_ms, r["count"]) for r in windows.collect()]
    got = [(r.user_id, r.campaign_id, r.at_ms, r.change, r["count"]) for r in changes.collect()]
    expected = changes_by_hand(rows, max(r[2] for r in rows))
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(change == "expired" for _, _, _, change, _ in got)
    c = ["user_id", "campaign_id", "count", "last_write_ms", "resets"]
    assert set(current_counters(changes).select(*c).collect()) == set(S.frequency_counters(windows).select(*c).collect())


def test_counters_share_entries_of_the_state_store(spark, sf001):
    log = read_table(spark, sf001, "impression_log")
    landing, root = tempfile.mkdtemp(prefix="adflow-topic-"), tempfile.mkdtemp(prefix="adflow-state-")
    log.write.parquet(f"{landing}/part0")
    sink = run_impression_stream(topic_stream(spark, log.schema, f"{landing}/part*"), root, f"{root}/_ck")
    run_counters(spark, root, f"{root}/_counters", groups=4)
    assert spark.read.format("statestore").load(f"{root}/_counters").count() <= 4
    c = ["user_id", "campaign_id", "count", "last_write_ms", "resets"]
    counters = current_counters(counter_history(spark, root)).select(*c).collect()
    assert len(counters) > 4 and set(counters) == set(S.frequency_counters(sink.windows(spark)).select(*c).collect())


def test_stream_auction_equals_batch(spark, sf001):
    a = state_jobs.stream_auction(spark, sf001)
    b = state_jobs.auction_decisions_with_state(spark, sf001).select(*a.columns)
    assert _same(a, b)


def test_stream_auction_decides_a_repeated_line_once_across_restarts(spark, sf001):
    log = read_table(spark, sf001, "bid_log")
    landing, root = tempfile.mkdtemp(prefix="adflow-topic-"), tempfile.mkdtemp(prefix="adflow-auctions-")

    def run(name, which):
        log.where(which).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = topic_stream(spark, log.schema, f"{landing}/part*", max_files_per_trigger=1)
        return run_auction_stream(stream, root, f"{root}/_checkpoint", offers(spark, sf001), None)

    run("part0", "log_id % 2 = 0")
    sink = run("part1", "log_id % 3 = 0")
    decided = sink.decisions(spark)
    assert decided.count() == decided.select("log_id").distinct().count() > 0
    batch = auctions.decisions(spark, sf001).where("log_id % 2 = 0 or log_id % 3 = 0")
    assert set(decided.collect()) == set(batch.select(*decided.columns).collect())


def test_closed_loop_stream_equals_batch_with_late_lines_and_a_restart(spark, sf001):
    log = read_table(spark, sf001, "bid_log")
    landing, root = tempfile.mkdtemp(prefix="adflow-topic-"), tempfile.mkdtemp(prefix="adflow-loop-")
    inventory = offers(spark, sf001)

    def land(name, which):
        log.where(which).coalesce(1).write.parquet(f"{landing}/{name}")

    def run():
        stream = topic_stream(spark, log.schema, f"{landing}/part*", max_files_per_trigger=1)
        return run_closed_loop(stream, root, f"{root}/_checkpoint", inventory)

    land("part0", "log_id % 3 = 2")
    run()
    land("part1", "log_id % 3 = 0 or log_id % 6 = 2")  # half of the first lines once more
    land("part2", "log_id % 3 = 1")
    sink = run()
    batch = state_jobs.closed_loop_allocation(spark, sf001)
    assert _same(sink.decisions(spark).select(*batch.columns), batch)
    wins = batch.where("outcome = 'FILLED' and user_id <> ''").withColumnRenamed("winner_campaign_id", "campaign_id")
    windows = S.window_counts(wins.withColumn("category", F.lit("")))
    columns = ["user_id", "campaign_id", "count", "last_write_ms"]
    assert _same(sink.state(spark, "counters").select(*columns), S.frequency_counters(windows).select(*columns))


def test_avro_round_trip_keeps_rows(spark, odd):
    back = event_jobs.event_avro_roundtrip(spark, odd)
    src = read_table(spark, odd, "auction_events").select(*AUCTION_EVENT_COLUMNS)
    assert _same(back, src)


def test_outcome_stream_counts_each_request_once(spark, odd):
    out = event_jobs.auction_outcome_stream(spark, odd)
    ev = read_table(spark, odd, "auction_events")
    assert out.agg(F.sum("events")).first()[0] == ev.select("request_id").distinct().count()


def test_sink_by_user_counts_every_record(spark, odd):
    out = event_jobs.event_sink_by_user(spark, odd)
    n = {r.topic: r.n for r in out.groupBy("topic").agg(F.sum("events").alias("n")).collect()}
    assert n["auction-results"] == read_table(spark, odd, "auction_events").count()
    assert n["impression-events"] == S.impression_records(read_table(spark, odd, "impression_log")).count()
