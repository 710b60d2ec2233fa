"""Corpus jobs: each takes a session and a folder of tables and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm import bpe, embeddings, html, mixing, quality, search, sharding, simhash, token_files, toxicity, warc
from adflow.sources.tables import read_table


#: Weights that sources get in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: From this score on a document is called toxic.
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents")
    coded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), decode=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back."""
    docs = read_table(spark, sf_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1, in turn, takes of every document."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).drop("spans")


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards with equal row counts and equal mixtures."""
    dealt = sharding.interleaved_shards(read_table(spark, sf_dir, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint over 3-word shingles and its group at 3 differing bits or less."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_documents(read_table(spark, sf_dir, "documents")).drop("left_words")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside to test what was learned from the others."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


#: Capture time of page 0 in epoch seconds. A crawl without times fetched a page each second, and began
#: anew after so many seconds: ids can be of any size.
CRAWL_START, CRAWL_SECONDS = 1_767_225_600, 1_000_000_000


def archive_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and merge their index."""
    pages = read_table(spark, sf_dir, "pages")
    timed = pages.select("page_id", "url", "html", (CRAWL_START + F.pmod("page_id", F.lit(CRAWL_SECONDS))).alias("captured"))
    merged = warc.merge_runs(warc.read_index(warc.write_archives(timed)))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return merged.select(*first, "url_key", "captured", "capture_no", "offset", "length")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html.extract_pages(read_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and their group, at a cosine of 0.9 or more."""
    return embeddings.near_vectors(read_table(spark, sf_dir, "embeddings"), least=0.9)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=10)
