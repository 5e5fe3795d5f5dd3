"""The whole pipeline over made-up documents."""

import os

import corpus_pipeline
from invented import prose
from propensia.session import Scratch


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    exam = prose(900, 40)
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {60: texts[5], 61: f"{prose(901, 80)} {exam} {prose(902, 80)}", 62: "中文字" * 60, 63: None}
    docs = spark.createDataFrame([(i, t, "en" if i < 62 else None, "web", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("exam", exam)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = len(Scratch.opened)
    rows = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length").collect()
    assert {r["doc_id"] for r in rows} == set(range(60))
    assert all(r["length"] & (r["length"] - 1) == 0 for r in rows)
    # Only the tables of the stages' results and of the last stages are left.
    left = Scratch.opened[before:]
    assert len(left) <= 3 and all(os.path.isdir(s.folder) for s in left if s.spark is spark and "corpus" in s.folder)
