import random

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    random_prose,
    split,
    with_extra_columns,
)
from tests.support import create_df
from tillbook.llm.queries import read_table
from tillbook.sources.scratch import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_its_injected_cases(spark, datasets):
    sf_dir = str(datasets / "sf0.01")
    rng = random.Random(1)
    texts = {doc_id: random_prose(rng, 20) for doc_id in range(30)} | {30: None, 31: ""}
    benchmark_text = read_table(spark, sf_dir, "benchmark").first().text
    unique_text = random_prose(rng, 15)
    # Synthetic toxic example.
    texts[40] = (
        f"{random_prose(rng, 3)} stupid idiot {random_prose(rng, 2)} pathetic moron"
    )
    texts[41], texts[42] = texts[1], " ".join(
        apply_random_edits(rng, split(texts[2]), 1)
    )
    texts[43] = f"{unique_text}\n{' '.join(split(texts[3])[:60])}"
    texts[44] = " ".join(split(texts[4])[:40])
    texts[45] = f"{random_prose(rng, 9)} {benchmark_text}"
    rows = [
        (doc_id, text, None, ["web", "web", None][doc_id % 3], text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs = with_extra_columns(
        create_df(spark, [*rows, rows[5]], DOCUMENT_SCHEMA),
        "score",
        "component_id",
        "n_words",
        "row",
    )
    input_dtypes = docs.dtypes

    for (_, transform), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{40}, {41, 42}, {44}, {45}]
    ):
        docs = stage(transform(spark, docs, sf_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_dtypes and {
            row.doc_id for row in docs.collect()
        } == set(texts)
    filtered_rows = docs.collect()
    assert len(filtered_rows) == len(texts) and {
        row.doc_id: row.text for row in filtered_rows
    } == texts | {43: unique_text}
    assert all(
        row.n_chars == len(row.text or "") and row.n_words == "n_words"
        for row in filtered_rows
    )

    mixed_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, sf_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= set(texts) - {30, 31}
    assert {row.source for row in mixed_rows if row.epoch > 0} == {None}


def test_sample_dataset_produces_deduplicated_mix_with_lower_toxicity(spark, datasets):
    sf_dir = str(datasets / "sf0.01")
    mixed_pdf = corpus_pipeline.run(spark, sf_dir).toPandas()
    labels_pdf = read_table(spark, sf_dir, "labels").toPandas()
    assert (
        labels_pdf[labels_pdf.doc_id.isin(mixed_pdf.doc_id)].toxic.mean()
        < labels_pdf.toxic.mean() / 2
    )
    assert mixed_pdf[mixed_pdf.epoch == 0].text.is_unique and len(mixed_pdf) > 500


def test_empty_dataset_produces_empty_mix(spark, tmp_path):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
