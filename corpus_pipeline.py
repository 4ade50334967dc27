"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as read back
from Parquet, and returns the ones it keeps; the last returns where each
kept document's tokens lie in the training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.language import UNKNOWN, fit_language_model, with_language
from tidewatch.llm.lines import without_repeated_lines
from tidewatch.llm.mixing import mixed, with_topic
from tidewatch.llm.packing import packed, token_pieces
from tidewatch.llm.queries import held_out, read
from tidewatch.llm.simhash import near_duplicate_groups
from tidewatch.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language that the corpus's labels name: null texts and those without a letter."""
    model = fit_language_model(read(spark, folder, "documents").where(~held_out()))
    return with_language(docs, model, name="_lang", score="_score").where(F.col("_lang") != UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document has; a document that loses all its lines goes."""
    cleaned = without_repeated_lines(docs).where("lines_removed = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest id."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target weights."""
    drawn = mixed(with_topic(docs.select("doc_id", "source", "lang", "text"))).select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each result stored before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
