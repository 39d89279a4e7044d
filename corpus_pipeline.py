"""The corpus pipeline: documents in, pieces for training out.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept.  ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it back, so a lost executor or a failed stage never
costs the work of earlier stages.

Documents with a NULL or empty text go in the first stage, as too short.  Of rows with
equal texts one is left; the others lose all their lines and go on as empty texts, which
become rows without pieces.  Columns other than the id and the text pass unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise.llm.decontamination import drop_contaminated
from panelwise.llm.jobs import piece_model, read
from panelwise.llm.line_dedup import drop_repeated_lines
from panelwise.llm.near_duplicates import drop_near_duplicates
from panelwise.llm.pieces import encode_pieces
from panelwise.llm.repetition import keep_varied
from panelwise.sources.storage import new_location, subpath


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_varied(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line of the corpus equals or resembles."""
    return drop_repeated_lines(docs, percent=80)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"), percent=80)


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left, with a tenth of the merges left out."""
    return encode_pieces(docs, piece_model(), dropout=0.1, seed=1)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pieces", pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage in turn to the table ``documents``."""
    docs, folder = read(spark, data_dir, "documents"), new_location(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        written = subpath(folder, f"stage{i}")
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
