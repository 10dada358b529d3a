from pyspark.sql import functions as F

import corpus_pipeline
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text, save, split_words

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)}
    # The insult and the low-quality texts are synthetic.
    toxic = {
        doc_id: f"{generate_text(doc_id, 30)} Grobnik!" for doc_id in range(20, 26)
    }
    low_quality = {
        30: None,
        31: "too short.",
        32: " | ".join(generate_text(32, 40).split()),
    }
    duplicates = {40: clean[1], 41: f"Preface. {clean[2]}"}
    with_quote = f"{generate_text(50, 150)}\n{clean[3][:600]}"
    with_boilerplate = f"{generate_text(51, 60)}\nAll rights reserved."
    texts = (
        clean
        | toxic
        | low_quality
        | duplicates
        | {50: with_quote, 51: with_boilerplate}
    )
    raw_df = documents(
        spark, [*texts.items(), (5, clean[5]), (None, generate_text(60, 50))]
    )
    docs_df = raw_df.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "kept": F.lit("mine"),
            "score": F.lit(-1),
        }
    )
    save(
        create_small_dataframe(
            spark,
            [(doc_id, int(doc_id in toxic)) for doc_id in range(25)],
            LABELS_SCHEMA,
        ),
        tmp_path,
        "labels",
    )
    data_dir = save(docs_df, tmp_path, "documents")
    input_dtypes = docs_df.dtypes
    results = []

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())

    *filter_results, packed_rows = results
    removed_ids = [
        set(texts) - {row.doc_id for row in result} for result in filter_results
    ]
    assert removed_ids == [
        set(low_quality),
        set(low_quality | toxic),
        set(low_quality | toxic | duplicates),
        set(low_quality | toxic | duplicates),
    ]
    expected_texts = clean | {
        50: f"{generate_text(50, 150)}\n",
        51: generate_text(51, 60),
    }
    assert sorted(filter_results[-1]) == [
        (doc_id, text, len(text), "mine", -1) for doc_id, text in expected_texts.items()
    ]
    assert {row.doc_id: row.n_tokens for row in packed_rows} == {
        doc_id: len(split_words(text)) for doc_id, text in expected_texts.items()
    }
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(packed_rows)


def test_handles_empty_corpus(spark, tmp_path):
    save(create_small_dataframe(spark, [], LABELS_SCHEMA), tmp_path, "labels")
    assert (
        corpus_pipeline.run(
            spark, save(documents(spark, []), tmp_path, "documents")
        ).count()
        == 0
    )
