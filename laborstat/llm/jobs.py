"""The corpus operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document, page or
vector, or one per finding, over the whole table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm import (
    alignment,
    decontamination,
    embeddings,
    metric_tree,
    mixing,
    near_documents,
    passages,
    sharding,
    token_counts,
    token_files,
    toxicity,
    warc,
    whitening,
)
from laborstat.llm.running import running_total
from laborstat.llm.staging import staged
from laborstat.llm.whole_numbers import whole_numbers
from laborstat.sources.tables import new_run_folder, read_table

SHARDS = 16


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and n_tokens: greedy longest-match pieces of a public 50,000-piece vocabulary."""
    vocabulary = token_counts.read_rank_vocabulary(_tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), token_counts.piece_counter(vocabulary))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, in training order."""
    docs = read_table(spark, data_dir, "documents")
    row_hash = F.xxhash64("doc_id", "text")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), row_hash.alias("row_hash"))
    mixed = mixing.mix_sources(staged(sized, "sizes"), F.col("size"), F.col("row_hash"))
    return mixing.in_training_order(mixed).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.positions"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there, and its shard once there is one more."""
    docs = read_table(spark, data_dir, "documents")
    tree = sharding.even_tree(SHARDS)
    grown = sharding.with_region(tree, "region-new", {"rack-new": {SHARDS: 1.0}})
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    )
    numbered = running_total(staged(placed, "shards"), "shard", "row_hash", F.lit(1), "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of each document."""
    return near_documents.near_documents(read_table(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of each document that other documents hold as well."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def write_tokens(docs: DataFrame) -> DataFrame:
    """Token files of `docs`, written below the shared folder and read back (see `read_token_files`)."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = token_files.token_folder(docs.sparkSession)
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer, folder))


def write_tokens_as_stored(docs: DataFrame) -> DataFrame:
    """Token files of `docs` in the order in which its rows lie in the Parquet files that it was read from.

    The files are keyed by each row's place in that order, so a document that is read
    several times lies where each reading is due. Returns what `write_tokens` does.
    Documents that were not read from files are written in the order of doc_id.
    """
    file = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    more = F.coalesce(F.regexp_extract(F.col("_metadata.file_name"), r"\.c(\d+)\.", 1).try_cast("long"), F.lit(0))
    place = (F.shiftleft(file, 40) + F.shiftleft(more, 32) + F.col("_metadata.row_index")).alias("place")
    try:
        placed = docs.select(place, F.col("doc_id").alias("id"), "text")
    except AnalysisException:  # no `_metadata`: these rows come from elsewhere
        return write_tokens(docs)
    found = write_tokens(placed.select(F.col("place").alias("doc_id"), "text"))
    ids = placed.select("place", F.col("id").cast("long").alias("id"))
    return found.join(ids, found["doc_id"] == ids["place"]).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, as read back from the token files."""
    return write_tokens(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of each embedding among those of its label."""
    return embeddings.near_vectors(read_table(spark, data_dir, "embeddings"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the web archives written for them."""
    folder = new_run_folder(spark, "archives")
    records = warc.read_records(warc.write_archives(read_table(spark, data_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept from training to measure the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document, from a model that never saw the held-out fifth's labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels, ~held_out(F.col("doc_id")))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers cut each document, group by group, and how usual that is in the corpus."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        aligner = alignment.Aligner(tokenizer, file.read())
    found = alignment.align_documents(read_table(spark, data_dir, "documents"), aligner, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def highest_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product with each hundredth one."""
    vectors = metric_tree.one_vector_each(whole_numbers(read_table(spark, data_dir, "embeddings"), 1024))
    return metric_tree.highest_products(vectors, F.col("id") % 100 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in whole 64ths, along the 32 uncorrelated directions in which they vary most."""
    vectors = whole_numbers(read_table(spark, data_dir, "embeddings"), 64, 1_000_000)
    return whitening.whiten(vectors).withColumnRenamed("id", "vec_id")
