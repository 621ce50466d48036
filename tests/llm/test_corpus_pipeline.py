"""The toxic text and personal data in these tests are synthetic."""

import hashlib
from collections import Counter

import corpus_pipeline
from cardsift.frames import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, personal_data string"


def write_tables(spark, folder, rows):
    documents = [
        (doc_id, text, None, source, len(text or ""), "x", "y")
        for doc_id, text, source in rows
    ]
    spark.createDataFrame(documents, SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    long_text = " ".join(f"word{i}" for i in range(50_000))
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, "you stupid idiot", "a"),
        (4, long_text, "a"),
        (5, long_text + " more", "b"),
    ]
    rows += [
        (6, "write to ann@example.org", None),
        (7, "said twice", "b"),
        (7, "said twice", "b"),
    ]
    docs = write_tables(spark, tmp_path, rows)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), "test")
        outputs[name] = sorted(docs.collect())

    assert [row.doc_id for row in outputs["toxicity"]] == [1, 2, 4, 5, 6, 7, 7]
    assert [row.doc_id for row in outputs["simhash_near_dedup"]] == [1, 4, 6, 7]
    assert outputs["pii"][2] == (6, "write to [EMAIL]", None, None, 16, "x", "y")
    assert outputs["pii"][:2] == outputs["simhash_near_dedup"][:2]
    assert Counter(row.doc_id for row in outputs["source_mix"])[7] == 2 and set(
        outputs["source_mix"]
    ) == set(outputs["pii"])
    assert [(row.doc_id, row.decoded_sha256) for row in outputs["byte_bpe"]] == [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in outputs["source_mix"]
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
