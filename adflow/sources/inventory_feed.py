"""Applying headered CSV inventory feeds to the inventory tables.

Feeds arrive as lines (batch_id, file_name, line_no, line). Batches apply in batch order and
lines in line order within a file; line 1 of a file is its header. Cells are split on every
comma (there is no quoting) and kept as written. A line is rejected when its cell count
differs from the header's or a typed cell does not parse; an accepted line whose id already
exists (stored, or inserted by an earlier line) is skipped; an advertiser whose domain is
already taken is rejected; everything else is inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adflow.config import MAX_BROADCAST_ROWS
from adflow.session import checked_broadcast, work_root

# Columns of each inventory file, and which of them are typed.
FILE_COLUMNS = {
    "advertisers.csv": ["id", "name", "domain"],
    "campaigns.csv": ["id", "advertiser_id", "category", "bid_price", "frequency_cap", "active"],
    "creatives.csv": ["id", "campaign_id", "width", "height", "markup"],
}
TABLE_OF_FILE = {"advertisers.csv": "advertisers", "campaigns.csv": "campaigns", "creatives.csv": "creatives"}
INT_COLUMNS = {"frequency_cap", "width", "height"}
DECIMAL_COLUMNS = {"bid_price"}


def _cell(name: str) -> F.Column:
    pos = F.array_position(F.col("_header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("_cells"), pos.cast("int")))


def _parses(name: str) -> F.Column:
    v = _cell(name)
    if name in INT_COLUMNS:
        return v.rlike(r"\A[+-]?[0-9]+\z") & v.try_cast("int").isNotNull()
    if name in DECIMAL_COLUMNS:
        return v.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z") & v.try_cast("decimal(10,4)").isNotNull()
    return F.lit(True)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Data lines of the feed with their cells, header and parse verdict.

    Columns: batch_id, file_name, line_no, line, id, _cells, _header, accepted, reason.
    """
    lines = feed.filter(~F.col("line").rlike(r"^\s*$"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "batch_id", "file_name", F.split("line", ",", -1).alias("_header")
    )
    headers = checked_broadcast(headers, MAX_BROADCAST_ROWS)
    data = lines.filter(F.col("line_no") > 1).withColumn("_cells", F.split("line", ",", -1))
    data = data.join(headers, ["batch_id", "file_name"], "left")
    count_ok = F.size("_cells") == F.size("_header")
    type_ok = F.lit(True)
    for fname, cols in FILE_COLUMNS.items():
        ok = F.lit(True)
        for c in cols:
            ok = ok & _parses(c) & (F.array_position(F.col("_header"), c) > 0)
        type_ok = F.when(F.col("file_name") == fname, ok).otherwise(type_ok)
    reason = F.when(F.col("_header").isNull() | ~count_ok, F.lit("cell_count")).when(~type_ok, F.lit("bad_value"))
    return data.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).withColumn(
        "id", F.col("_cells")[0]
    )


def _typed(lines: DataFrame, fname: str, *keep: str) -> DataFrame:
    cols = [F.col(c) for c in keep]
    for c in FILE_COLUMNS[fname]:
        v = _cell(c)
        if c in INT_COLUMNS:
            v = v.try_cast("int")
        elif c in DECIMAL_COLUMNS:
            v = v.try_cast("decimal(10,4)")
        elif c == "active":
            v = F.coalesce(F.lower(v) == "true", F.lit(False))
        cols.append(v.alias(c))
    return lines.select(*cols)


def apply_feed(
    feed: DataFrame, advertisers: DataFrame, campaigns: DataFrame, creatives: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Apply the feed to the stored tables.

    Returns (status per non-blank data line, the rows to append per table, rejected lines with
    their reason). Statuses: 'inserted', 'skipped', 'rejected'.
    """
    parsed = parse_feed(feed)
    stored = {"advertisers.csv": advertisers, "campaigns.csv": campaigns, "creatives.csv": creatives}
    order = ["batch_id", "line_no"]
    results = []
    for fname, table in stored.items():
        lines = parsed.filter(F.col("file_name") == fname)
        ids = checked_broadcast(table.select(F.col("id").alias("id")).distinct(), MAX_BROADCAST_ROWS)
        exists = lines.join(ids.withColumn("_exists", F.lit(True)), "id", "left")
        rejected = exists.filter(~F.col("accepted")).withColumn("status", F.lit("rejected"))
        ok = exists.filter(F.col("accepted"))
        old = ok.filter(F.col("_exists").isNotNull()).withColumn("status", F.lit("skipped"))
        new = ok.filter(F.col("_exists").isNull()).drop("_exists")
        if fname == "advertisers.csv":
            statuses = _resolve_advertisers(new, table)
        else:
            first = F.row_number().over(Window.partitionBy("id").orderBy(*order)) == 1
            statuses = new.withColumn("status", F.when(first, "inserted").otherwise("skipped"))
        results += [rejected.drop("_exists"), old.drop("_exists"), statuses]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    status = out.select(
        "batch_id", "file_name", "line_no", "id", "status", "reason", "line", "_cells", "_header"
    ).checkpoint()
    inserted = {
        TABLE_OF_FILE[f]: _typed(status.filter((F.col("file_name") == f) & (F.col("status") == "inserted")), f)
        for f in FILE_COLUMNS
    }
    quarantine = status.filter(F.col("status") == "rejected").select(
        "batch_id", "file_name", "line_no", "line", F.coalesce("reason", F.lit("duplicate_domain")).alias("reason")
    )
    return status.select("batch_id", "file_name", "line_no", "id", "status"), inserted, quarantine


def _resolve_advertisers(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Statuses of accepted advertiser lines with new ids, in feed order.

    A line is inserted when neither its id nor its domain is taken by then. Insertions are found
    in rounds: a line that comes first among the open lines both for its id and for its domain is
    inserted, and the open lines that share its id or domain can't be inserted any more. Each
    round settles at least the earliest open line. Of the lines that were not inserted, those
    whose id an earlier line had inserted are skipped; the others lost their domain and are
    rejected.
    """
    domains = stored.select(F.col("domain").alias("_dom")).distinct()
    lines = new.withColumn("_domain", _cell("domain")).withColumn("_ord", F.struct("batch_id", "line_no"))
    work_root(new.sparkSession)
    lines = lines.checkpoint()
    pending = lines.join(domains, lines._domain == domains._dom, "left_anti").select("id", "_domain", "_ord")
    inserted = pending.limit(0)
    while True:
        pending = pending.checkpoint()
        if pending.isEmpty():
            break
        first_id = F.min("_ord").over(Window.partitionBy("id"))
        first_dom = F.min("_ord").over(Window.partitionBy("_domain"))
        marked = pending.withColumn("_win", (F.col("_ord") == first_id) & (F.col("_ord") == first_dom))
        winners = marked.filter("_win").drop("_win")
        inserted = inserted.union(winners)
        pending = (
            marked.filter(~F.col("_win"))
            .drop("_win")
            .join(winners.select("id"), "id", "left_anti")
            .join(winners.select("_domain"), "_domain", "left_anti")
            .select("id", "_domain", "_ord")
        )
    won = inserted.select("id", F.col("_ord").alias("_won"))
    status = (
        F.when(F.col("_ord") == F.col("_won"), "inserted")
        .when(F.col("_won") < F.col("_ord"), "skipped")
        .otherwise("rejected")
    )
    out = lines.join(won, "id", "left").withColumn("status", status)
    reason = F.when(F.col("status") == "rejected", "duplicate_domain").otherwise(F.col("reason"))
    return out.withColumn("reason", reason).drop("_domain", "_ord", "_won").checkpoint()


#: Version of what is stored before any batch of the feed.
STORED = -1


def _in_order(batch: str = "batch_id", line: str = "line_no") -> F.Column:
    return F.struct(F.col(batch).cast("long").alias("batch"), F.col(line).cast("long").alias("line"))


def _domain_conflicts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The places (``at``) of advertiser lines whose domain another advertiser has at that point.

    lines: id, domain and at. A line's fate depends on earlier lines only. So all are judged at once as
    if the conflicts found so far were all, again and again, until nothing changes: each pass settles
    at least the first line that was judged wrongly.
    """
    first = F.struct(F.lit(STORED).cast("long").alias("batch"), F.lit(0).cast("long").alias("line"))
    before = stored.select("id", "domain", first.alias("at"))
    next_of_id = F.lead("at").over(Window.partitionBy("id").orderBy("at"))
    rejected, seen = lines.select("at").limit(0), None
    while True:
        held = before.unionByName(lines.join(rejected, "at", "left_anti").select("id", "domain", "at"))
        held = held.select(F.col("id").alias("_id"), "domain", F.col("at").alias("_from"), next_of_id.alias("_until"))
        taken = (F.col("_id") != F.col("id")) & (F.col("_from") < F.col("at")) & (F.col("_until").isNull() | (F.col("_until") > F.col("at")))
        rejected = lines.join(held, "domain").where(taken).select("at").distinct().checkpoint()
        now = rejected.agg(F.count("*"), F.sum(F.xxhash64("at").cast("decimal(38,0)"))).first()
        if now == seen:
            return rejected
        seen = now


def feed_versions(
    feed: DataFrame, advertisers: DataFrame, campaigns: DataFrame, creatives: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The inventory under each batch of a feed that replaces rows.

    An accepted line replaces the row of its id. An advertiser line is rejected if another advertiser
    has its exact domain by then. Returns each table with the batches its rows hold for, ``from_batch``
    (``STORED``: from the start) to before ``until_batch`` (null: to the end), and the rejected lines
    with their reason.
    """
    work_root(feed.sparkSession)
    parsed = parse_feed(feed).withColumn("at", _in_order()).checkpoint()
    good = parsed.where("accepted")
    named = good.where("file_name = 'advertisers.csv'").select("id", _cell("domain").alias("domain"), "at")
    taken = _domain_conflicts(named, advertisers)
    good = good.join(taken.withColumn("file_name", F.lit("advertisers.csv")), ["file_name", "at"], "left_anti")
    tables = {}
    for fname, stored in {"advertisers.csv": advertisers, "campaigns.csv": campaigns, "creatives.csv": creatives}.items():
        lines = _typed(good.where(F.col("file_name") == fname), fname, "batch_id", "line_no")
        rows = stored.select(*FILE_COLUMNS[fname], F.lit(STORED).alias("batch_id"), F.lit(0).alias("line_no")).unionByName(lines)
        last = F.row_number().over(Window.partitionBy("id", "batch_id").orderBy(F.desc("line_no"))) == 1
        until = F.lead("batch_id").over(Window.partitionBy("id").orderBy("batch_id"))
        held = rows.withColumn("_last", last).where("_last").withColumn("until_batch", until)
        tables[TABLE_OF_FILE[fname]] = held.withColumnRenamed("batch_id", "from_batch").drop("_last", "line_no")
    conflicts = parsed.join(taken.select("at", F.lit("advertisers.csv").alias("file_name")), ["file_name", "at"], "left_semi")
    quarantine = parsed.where("not accepted").unionByName(conflicts.where("accepted").withColumn("reason", F.lit("duplicate_domain")))
    return tables, quarantine.select("batch_id", "file_name", "line_no", "line", "reason")
