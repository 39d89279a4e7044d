"""Corpus jobs with production parameters, each a function of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.decontamination import benchmark_passages
from panelwise.llm.filter_audit import count_failures, filter_orders
from panelwise.llm.licences import find_licences
from panelwise.llm.line_dedup import repeated_lines
from panelwise.llm.near_duplicates import near_duplicates
from panelwise.llm.packing import pack_documents
from panelwise.llm.page_text import extract_text
from panelwise.llm.pieces import PieceModel, encode_pieces
from panelwise.llm.repetition import repetition_report
from panelwise.llm.sharding import regular_tree, shard_plan, with_new_region
from panelwise.llm.substrings import duplicated_substrings
from panelwise.llm.toxicity import toxicity_scores, train
from panelwise.sources.storage import new_location
from panelwise.streaming.jobs import read_stream


PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model(folder: str | None = None) -> PieceModel:
    """The piece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return repetition_report(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "dup_line_char_share", "dup_ngram_char_share")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document or line of a document that is a known licence or notice."""
    return find_licences(read(spark, data_dir, "documents"))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that an earlier line of the corpus equals or resembles."""
    return repeated_lines(read(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document, with a tenth of the merges left out."""
    return encode_pieces(read(spark, data_dir, "documents"), piece_model(), dropout=0.1, seed=1)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, and where."""
    return benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that occur elsewhere."""
    return duplicated_substrings(read(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, whose labels are left for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    known = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity_scores(docs, train(docs, known)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document to keep."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 16 shards in 2 regions of 2 racks, and where a 17th shard would take them."""
    tree = regular_tree(regions=2, racks=2, shards=4)
    return shard_plan(read(spark, data_dir, "documents"), tree,
                      with_new_region(tree, "region2", shard=16))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return pack_documents(read(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five overlapping filters remove from each language, in every order."""
    table = read(spark, data_dir, "documents")
    docs = read_stream(spark, f"{data_dir}/documents.parquet", table.schema)
    return filter_orders(count_failures(docs, read(spark, data_dir, "labels"), new_location(spark, "filter_audit"),
                                        expected=table.count()))
