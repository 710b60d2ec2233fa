"""Prepares a text corpus for training: filter, de-duplicate, mix and tokenize.

Each stage takes the session, the documents that its predecessor kept, and the folder of tables, and
returns a DataFrame. ``run`` stores every stage's result before the next one starts, so a failure
costs one stage. Documents need ``doc_id``, ``text`` and ``source``. All columns are kept up to the
last stage. A document without an id is known by its source and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm import bpe, mixing, quality, simhash, toxicity
from adflow.llm.jobs import SOURCE_WEIGHTS, TOXIC_SCORE, held_out, tokenizer_file
from adflow.session import new_path, write_table
from adflow.sources.tables import read_table

KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    """Add a key that every document has; ids that were made up are positive and large."""
    unnamed = F.shiftrightunsigned(F.xxhash64("source", "text"), 1)
    return docs.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), unnamed))


def as_input(docs: DataFrame) -> DataFrame:
    """What the operators read, with the key as ``doc_id``."""
    return keyed(docs).select(F.col(KEY).alias("doc_id"), "source", "text")


def without(docs: DataFrame, ids: Column, verdicts: DataFrame) -> DataFrame:
    """The documents that no row of ``verdicts`` names."""
    gone = write_table(verdicts.select(ids.alias(KEY)).distinct(), new_path(docs.sparkSession, "rejected_documents"))
    return keyed(docs).join(gone, KEY, "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or consist of lines that many documents share."""
    verdicts = quality.judge_documents(as_input(docs))
    return without(docs, F.col("doc_id"), verdicts.where(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as labelled ones teach to tell them."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity.score_documents(as_input(docs), toxicity.train(docs, labels))
    return without(docs, F.col("doc_id"), scores.where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(as_input(docs), shingle=3, distance=3)
    first = without(docs, F.col("doc_id"), groups.where("doc_id <> component_id"))
    return keyed(first).dropDuplicates([KEY]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take of each source what its weight asks for; a document is repeated for each pass over it.

    Where a pass begins or ends inside a document, the row has that part of the text.
    """
    taken = mixing.mix_sources(as_input(docs), SOURCE_WEIGHTS).dropDuplicates(["doc_id"])
    spans = taken.select(F.col("doc_id").alias(KEY), "size", F.explode("spans").alias("span"))
    passes = spans.groupBy(KEY, "size", "span.pass").agg(F.min("span.from").alias("from"), F.max("span.to").alias("to"))
    passes = write_table(passes, new_path(spark, "mixture_passes"))
    start, end = F.col("_pass.from").cast("int"), F.col("_pass.to").cast("int")
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{mixing.WORD}"), 0)
    part = F.array_join(F.slice(words, start + 1, end - start), "")
    whole = (start == 0) & (end == F.col("_pass.size"))
    mixed = keyed(docs).join(passes.select(KEY, F.struct("size", "from", "to").alias("_pass")), KEY)
    mixed = mixed.withColumn("text", F.when(whole, F.col("text")).otherwise(part))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the last one's stored result."""
    folder, docs = new_path(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
