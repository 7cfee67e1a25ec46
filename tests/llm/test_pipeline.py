"""The pipeline over documents whose ids are null or occur again."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rows_are_told_apart_without_ids(spark, tmp_dir):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(40))
    leak, kept = text(), [text() for _ in range(6)]
    near = kept[5] + " more"
    rows = [(None, kept[0]), (None, kept[1]), (None, f"{text()} {leak}"), *[(3, kept[2])] * 3, (4, kept[3]), (4, f"{text()} {leak}"), (None, kept[4]), (9, kept[4]), (None, near), (6, kept[5])]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([("i", leak)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, tmp_dir)
    assert out.columns == [*docs.columns, "size", "taken"]
    ids = [None, None, 3, 4, 9, 6]
    assert sorted((r.text, r.doc_id) for r in out.collect()) == sorted(zip(kept, ids, strict=True))
