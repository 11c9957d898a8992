"""End-to-end tests for the corpus pipeline. The toxic text and benchmark question are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import document, make_edge_case_documents, random_text, table


def write_corpus(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        document(n, random_text(n, 400), source="ab"[n % 2]) for n in range(40)
    ]
    injected_docs = [
        document(100, f"{random_text(100, 80)}, you idiot."),
        document(101, f"{random_text(3, 400)} again"),
        document(102, f"{random_text(102, 80)} {random_text(500, 20)}"),
        # This near-duplicate is kept because the toxic original is dropped before deduplication.
        document(103, random_text(100, 80)),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path / "in",
        documents=clean_docs + injected_docs + make_edge_case_documents(),
        labels=[(n, 1, 0) for n in range(20)],
        benchmark=[(1, random_text(500, 20))],
    )
    output_dir = tmp_path / "out"
    output_rows = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    stage_ids = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    input_ids = Counter(
        row[0] for row in clean_docs + injected_docs + make_edge_case_documents()
    )
    assert [
        input_ids - stage_ids[0],
        stage_ids[0] - stage_ids[1],
        stage_ids[1] - stage_ids[2],
    ] == [{100: 1}, {101: 1, 9007: 1}, {102: 1}]
    assert stage_ids[3].keys() < stage_ids[2].keys() and max(stage_ids[3].values()) > 1
    assert Counter(row.doc_id for row in output_rows) == stage_ids[3]
    row_counts = corpus_pipeline.get_stage_row_counts(spark, str(output_dir))
    assert list(row_counts.values()) == [
        *(id_counts.total() for id_counts in stage_ids),
        len(output_rows),
    ]

    mtimes = {
        path: path.stat().st_mtime_ns for path in (output_dir / "mixing").iterdir()
    }
    (output_dir / "token_ids" / "_SUCCESS").unlink()
    assert Counter(
        corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()
    ) == Counter(output_rows)
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in (output_dir / "mixing").iterdir()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
