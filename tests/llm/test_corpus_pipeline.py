import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (i, generate_text(i, 90, lang), lang, "web")
        for i, lang in enumerate(list(SYLLABLES) * 110)
    ]
    mixed_lang_text = " ".join(
        generate_text("mixture", 900, lang).encode()[:3000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    injected_rows = [
        (500, "buy now " * 90),
        (501, mixed_lang_text),
        (502, clean_rows[0][1].capitalize()),
        (503, clean_rows[3][1] + " more"),
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, clean_rows + injected_rows + make_edge_case_rows())
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, df, sf_dir: stage_inputs.append(df) or stage(
            spark, df, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.columns == docs_df.columns for df in stage_inputs)
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (*stage_inputs, packed_df)
    ]
    dropped_ids = [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ]
    assert dropped_ids == [{500, *range(1000, 1006)}, {501}, {0}, {503}, set()]
    assert packed_df.filter("doc_id = 1050").count() == 1


@pytest.mark.parametrize(
    "rows", [[(1, "too short")], []], ids=["all rejected", "empty"]
)
def test_empty_or_fully_filtered_corpus_produces_no_batches(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    create_documents_df(spark, [(i, "text") for i in range(6)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_with_filters(**predicates):
        stages = [
            (name, lambda spark, df, sf_dir, predicate=predicate: df.filter(predicate))
            for name, predicate in predicates.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))

    failing_predicate = "assert_true(doc_id < 4) IS NULL"
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_with_filters(first="doc_id > 0", second=failing_predicate)
    resumed_df = run_with_filters(first=failing_predicate, second="doc_id != 3")
    assert resumed_df.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(row.doc_id for row in resumed_df.collect()) == [1, 2, 4, 5]
