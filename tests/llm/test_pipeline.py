"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    make_doc,
    make_edge_case_corpus,
    generate_text,
)
from tests.llm.test_packing import assert_packed
from tillbook.sources.tables import table_path

EMAIL_ADDRESS = "made.up@example.org"


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, monkeypatch, tokenizer_file
):
    text_overrides = {
        40: "too short",
        41: None,
        42: generate_text(0, 100) + " more",
        43: generate_text(1, 100),
        44: f"{generate_text(44, 99)} {EMAIL_ADDRESS}",
    }
    rows = [
        make_doc(i, text_overrides.get(i, generate_text(i, 100)), "ab"[i % 2])
        for i in range(45)
    ]
    make_corpus(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    stage_inputs = []

    def spy_on(stage):
        return lambda session, docs, data_dir: stage_inputs.append(docs) or stage(
            session, docs, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df = stage_inputs

    assert all(docs.dtypes == raw_df.dtypes for docs in stage_inputs)
    assert collect_sorted_rows(raw_df.exceptAll(filtered_df), "doc_id") == [
        (40,),
        (41,),
    ]
    assert collect_sorted_rows(filtered_df.exceptAll(deduplicated_df), "doc_id") == [
        (42,),
        (43,),
    ]
    ((doc_id, text, n_chars),) = collect_sorted_rows(
        redacted_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    )
    assert doc_id == 44 and EMAIL_ADDRESS not in text and n_chars == len(text)
    assert mixed_df.subtract(redacted_df).isEmpty()
    counts_by_source = dict(collect_sorted_rows(mixed_df.groupBy("source").count()))
    assert counts_by_source["a"] == 42 and counts_by_source["b"] in (19, 20)
    assert_packed(packed_df, mixed_df.toArrow().to_pylist(), tokenizer_file, 2048)


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", {None, 4, 6, 7, 8}),
        ("near_dedup", {None, 1, 2, 3, 4, 5, 6, 7, 10}),
        ("personal_data", {None, 1, 2, 3, 4, 5, 6, 7, 8, 10}),
        ("source_mix", {None, 4, 5, 6, 7, 8, 10}),
        ("packing", {None, 1, 2, 3, 4, 5, 6, 7, 8, 10}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tokenizer_file, name, doc_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        set(collect_by_doc_id(stage(spark, make_edge_case_corpus(spark), "unused")))
        == doc_ids
    )
    assert stage(spark, make_corpus(spark, []), "unused").isEmpty()
