import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pingtally.llm import queries
from pingtally.llm.corpus import read_table
from pingtally.sinks.scratch import stored
from tests.llm.support import (
    collect_by_doc_id,
    make_document_table,
    apply_random_edits,
    make_edge_case_df,
)

TABLES = ("documents", "labels", "benchmark")
JOBS = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
]


def collect_stage_results(spark, docs, folder: str) -> list[dict[int, dict]]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder))
        results.append(collect_by_doc_id(docs))
    return results


def test_each_stage_removes_only_its_injected_defects(spark, sample, sample_texts):
    positive_labels = (
        read_table(spark, sample, "labels")
        .filter("quality = 1")
        .orderBy("doc_id")
        .collect()
    )
    # Reverse the words onto one line to preserve quality but avoid shared lines or passages.
    texts = [
        " ".join(sample_texts[row.doc_id].split()[::-1]) for row in positive_labels
    ]
    clean_texts = list(
        {text[:20]: text for text in texts if text.count(" ") > 300}.values()
    )[:8]
    benchmark_text = read_table(spark, sample, "benchmark").first().text
    injected = {
        100: "!! ".join(clean_texts[0].upper().split()),
        101: clean_texts[0],
        102: apply_random_edits(clean_texts[1], 0, 2),
        103: f"{clean_texts[7]} {benchmark_text}",
    }
    texts = [
        f"{text}\nShare this page with {n} friends"
        for n, text in enumerate(clean_texts[:7])
    ]
    rows = [
        *texts,
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected.items()),
    ]
    stage_results = collect_stage_results(
        spark, spark.createDataFrame(make_document_table(rows)), sample
    )
    assert [sorted(set(result) & set(injected)) for result in stage_results] == [
        [101, 102, 103],
        [101, 102, 103],
        [103],
        [],
        [],
    ]
    for result in stage_results[1:]:
        assert [(result[n]["text"], result[n]["n_chars"]) for n in range(7)] == [
            (text, len(text)) for text in clean_texts[:7]
        ]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, sample) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), folder / f"{name}.parquet")
    return str(folder)


def test_edge_case_rows_pass_all_stages_without_labels_or_benchmark(
    spark, empty_tables
):
    docs = make_edge_case_df(spark)
    *filtered, mixed = collect_stage_results(spark, docs, empty_tables)
    assert filtered == [collect_by_doc_id(docs)] * 4
    assert set(filtered[0]) - set(mixed) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_tables, job):
    result_df = job(spark, empty_tables)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
