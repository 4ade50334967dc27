"""Corpus jobs over a folder of input tables, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.embeddings import near_duplicate_vectors
from tidewatch.llm.language import fit_language_model, with_language
from tidewatch.llm.lines import without_repeated_lines
from tidewatch.llm.mixing import mixed, with_topic
from tidewatch.llm.packing import packed, token_pieces
from tidewatch.llm.passages import repeated_passages
from tidewatch.llm.phrases import collocations
from tidewatch.llm.sharding import interleaved_shards
from tidewatch.llm.simhash import near_duplicate_groups
from tidewatch.llm.topk import highest_inner_products
from tidewatch.llm.toxicity import fit_toxicity_model, with_toxicity
from tidewatch.sources.channel import table_path

#: From this score on a text counts as toxic.
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    return near_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, by a model fitted on those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), model, score="score").select(
        "doc_id", "held_out", "lang_pred", "score")


def _likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key isn't in `keys`, before a join has to move them.

    The keys' hashes set bits in 2**20 words of 64 bits, which bounds what is
    broadcast at 16 MB.  Rows that match are never dropped; beyond about
    50 million keys few others are either.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(1 << 26))
    words = (keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(_bit % 64))")).alias("_bits")))
    marked = rows.withColumn("_bit", bit).withColumn("_of", F.shiftright("_bit", 6))
    return (marked.join(F.broadcast(words), F.col("_of") == F.col("_word"))
            .where(F.expr("(shiftrightunsigned(_bits, int(_bit % 64)) & 1) = 1")).drop("_bit", "_of", "_word", "_bits"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a model fitted on the labelled ones not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = read(spark, folder, "labels").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(_likely_in(docs.where(~F.col("held_out")), labels, "doc_id").join(labels, "doc_id"))
    return with_toxicity(docs, model, name="score").select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens.

    `tokenizer` is a byte-level BPE vocabulary file, by default
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer)
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards with equal row counts and the corpus's mixture of sources."""
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = read(spark, folder, "documents").select(
        "doc_id", "source", (F.length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return interleaved_shards(sized, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document has, give or take a word."""
    return without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have tempered token shares."""
    return mixed(with_topic(read(spark, folder, "documents").select("doc_id", "source", "lang", "text")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and keep decision of each vector, at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 19 words or more that occur in several places, with the document that has them first."""
    return repeated_passages(read(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    found = collocations(read(spark, folder, "documents"))
    return found.select(F.col("scope").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase",
                        *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector, over components in units of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = read(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    queries = vectors.where(F.col("vec_id") % 100 == 0).withColumnRenamed("vec_id", "query_id")
    return highest_inner_products(vectors, queries)
