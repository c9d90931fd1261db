"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lastword.llm.byte_bpe import decode_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    generate_words,
    table,
    add_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(generate_words(7, 30))
FOOTER = " ".join(generate_words(8, 55))


def text(seed):
    return " ".join(generate_words(seed, 120))


CLEAN_DOCS = [(n, text(n)) for n in range(100, 260)]
TOXIC_DOCS = [(n, f"{text(n)} grumbler grumbling grumbled") for n in range(300, 340)]
INJECTED_DOCS = [
    (400, f"{text(400)}\n{FOOTER}"),
    (401, f"{FOOTER}\n{text(401)}"),
    (402, text(100)),
    (403, text(101) + " more"),
    (404, f"{text(404)} {BENCHMARK_ITEM}"),
    (405, f"{text(102)} again\n{FOOTER}"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, [*EDGE_CASE_ROWS, *CLEAN_DOCS, *TOXIC_DOCS, *INJECTED_DOCS])
    docs = add_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long")), "score", "ids"
    )
    docs.write.parquet(f"{source_dir}/documents.parquet")
    labels = [(n, int(n >= 300)) for n, _ in [*CLEAN_DOCS, *TOXIC_DOCS]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{source_dir}/labels"
    )
    table(spark, [(0, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, source, tmp_path, monkeypatch
):
    def failing_stage(*args):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], failing_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, source, str(tmp_path))
    completed_stages = [(name, failing_stage) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[3:]])
    encoded = corpus_pipeline.run(spark, source, str(tmp_path))

    stage_input = spark.read.parquet(f"{source}/documents.parquet")
    for (name, _), dropped_ids in zip(
        stages, [{n for n, _ in TOXIC_DOCS}, set(), {1, 402, 403, 405}, {404}]
    ):
        stage_output = spark.read.parquet(f"{tmp_path}/{name}/attempt-1.parquet")
        rows = stage_output.collect()
        assert (
            stage_output.dtypes == stage_input.dtypes
            and preserves_conflicting_columns(rows)
        )
        assert {row.doc_id for row in stage_input.collect()} - {
            row.doc_id for row in rows
        } == dropped_ids
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
        stage_input = stage_output
    texts = {
        row.doc_id: row.decoded.decode() for row in decode_documents(encoded).collect()
    }
    assert encoded.count() == stage_input.count()
    assert (texts[400], texts[401]) == (INJECTED_DOCS[0][1], text(401))
    assert dict(CLEAN_DOCS).items() <= texts.items()


def test_drops_benchmark_leaks_after_line_deduplication(spark, tmp_path):
    def generate_lines(seed, *word_counts):
        return [
            " ".join(generate_words(seed + n, count))
            for n, count in enumerate(word_counts)
        ]

    long_prefix_lines = generate_lines(10, 20, 30, 3)
    short_boundary_lines = generate_lines(20, 8, 30, 8)
    items = ["\n".join(long_prefix_lines), "\n".join(short_boundary_lines)]
    quotes = [*items, *items, long_prefix_lines[0], short_boundary_lines[0], ""]
    docs = table(
        spark,
        [(n, f"{text(100 + n)} {q} {text(200 + n)}") for n, q in enumerate(quotes)],
    )
    benchmark = table(spark, [*enumerate([*items, None, "\n"])], "item_id")
    benchmark.write.parquet(f"{tmp_path}/benchmark")
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    decontaminated = corpus_pipeline.remove_benchmark_leaks(
        spark, deduplicated, str(tmp_path)
    )
    assert sorted(row.doc_id for row in decontaminated.collect()) == [5, 6]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, tmp_path, name, stage):
    empty_docs = table(spark, [])
    empty_source = empty_docs.selectExpr("*", "0 AS toxic", "0 AS item_id")
    for table_name in ("documents", "labels", "benchmark"):
        empty_source.write.parquet(f"{tmp_path}/{table_name}")
    assert stage(spark, empty_docs, str(tmp_path)).collect() == []
