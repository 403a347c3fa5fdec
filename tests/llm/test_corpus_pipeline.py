"""Every pipeline stage keeps the table's columns, also ones named like the stages' own."""

import corpus_pipeline
from clinscore.llm import near_dedup, substring_dedup, toxicity


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(packed.columns)
    assert 0 < packed.select("doc_id").distinct().count() < 1000


def test_filters_keep_columns_and_null_ids(spark):
    long = " ".join(f"w{k}" for k in range(40))
    rows = [(1, long, 5, "a"), (2, long, 6, "b"), (None, "other", 7, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long, id string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert sorted(r.id for r in kept.collect()) == ["a", "c"] and kept.columns == docs.columns
    cut = substring_dedup.drop_repeated_passages(docs)
    assert sorted(r.id for r in cut.collect()) == ["a", "c"] and cut.columns == docs.columns
    clean = toxicity.drop_toxic(docs, toxicity.ToxicityModel({"w3": 20.0}, -1.0))
    assert [r.id for r in clean.collect()] == ["c"]
