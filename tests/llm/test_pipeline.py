"""The corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from panelwise.llm.pieces import PieceModel, decode_pieces
from panelwise.sources.storage import new_location

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(4000)], k=n))


def test_every_stage_takes_effect_and_clean_documents_stay(spark):
    near = prose(2).split(" ")
    near[40] = "changed"
    line = prose(90, 30)
    texts = {1: prose(1), 2: prose(2), 3: prose(2), 4: " ".join(near), 5: None, 6: "", 7: "too short",
             8: "echo " * 60, 9: prose(3) + "\n" + line, 10: prose(4) + "\n" + line, 11: prose(5) + " " + prose(70, 30)}
    rows = [(i, text, None, "x", None) for i, text in texts.items()] + [(1, texts[1], "en", None, 5)]
    folder = new_location(spark, "pipeline_test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    out = corpus_pipeline.run(spark, folder)
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kept = {r.doc_id: r.text for r in decode_pieces(out, model).collect()}
    assert {i: text for i, text in kept.items() if text} == {1: texts[1], 2: texts[2], 9: texts[9], 10: prose(4)}
    assert not {5, 6, 7, 8, 11} & set(kept) and all(r.lossless for r in out.collect())


def test_an_empty_table(spark):
    folder = new_location(spark, "pipeline_test")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
