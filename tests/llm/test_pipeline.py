"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(1000, 25)


def write_corpus(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx", None, None if text is None else len(text))
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(documents(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_each_stage_removes_expected_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 112)]
    rows_with_footer = [
        (doc_id, f"{text}\nCopyright {doc_id} by the author")
        for doc_id, text in clean_rows
    ]
    injected_rows = [
        (200, "12 34"),
        (201, "Copyright 7 by the author"),
        (202, clean_rows[0][1].upper()),
        (203, f"So {QUESTION}"),
    ]
    docs = write_corpus(
        spark, tmp_path, [*EDGE_CASE_DOCUMENTS, *rows_with_footer, *injected_rows]
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    remaining_ids = [doc_id for doc_id, in docs.select("doc_id").collect()]
    removed_ids_by_stage = [[None, 1, 2, 3, 200], [201], [6, 202], [203]]
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        stage_df = spark.read.parquet(str(tmp_path / "work" / stage_name))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert stage_df.dtypes == docs.dtypes
        assert collect_sorted_rows(stage_df.select("doc_id")) == collect_sorted_rows(
            zip(remaining_ids, strict=True)
        )
    assert (
        collect_sorted_rows(stage_df.filter("doc_id >= 100").select("doc_id", "text"))
        == clean_rows
    )
    assert stage_df.filter("n_chars <> length(text)").isEmpty()
    assert_conflicting_columns_preserved(stage_df)
    assert collect_sorted_rows(
        pieces.filter("piece = 0").select("doc_id")
    ) == collect_sorted_rows(stage_df.select("doc_id"))


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
