import random
from collections import defaultdict

import pytest

from pingtally.llm import queries
from pingtally.llm.decontamination import contamination_report, drop_contaminated
from pingtally.plain_sql import load_sql
from tests.llm.support import (
    alphanumeric_words,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support.results import assert_same


def brute_force(texts: dict[int, str], items: list[tuple]) -> dict[int, dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = alphanumeric_words(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids.update(matched_ids)
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        result[doc_id] = {
            "doc_id": doc_id,
            "n_words": len(words),
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
            "n_hit": len(hit_positions),
            "item_ids": sorted(map(str, item_ids - {None})),
        }
    return result


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def test_matches_reference_sql_on_sample(spark, sample):
    result = queries.benchmark_contamination(spark, sample)
    assert 0 < result.filter("contaminated").count() < 100
    assert_same(result, run_sql(load_sql("benchmark_contamination"), sample))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_dense_overlaps_match_brute_force_across_item_lengths(
    request, spark, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(1)

    def make_text(length: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "b", "é", "É"], [9, 9, 9, 1, 1], k=length)
        )

    items = [
        (n, make_text(length))
        for n, length in enumerate([4, 5, 6, 7, 9, 10, 11, 30] * 2)
    ]
    items += [
        (20, "É"),
        (21, "é b"),
        (22, "b é b"),
        (100, items[7][1]),
        (3, make_text(12)),
        items[0],
    ]
    texts = [make_text(length) for length in range(120)]
    report = contamination_report(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_by_doc_id(report) == brute_force(dict(enumerate(texts)), items)


def test_flags_ten_word_overlap_but_not_nine(spark):
    words = generate_text(1, 30).split()
    texts = [
        " ".join(words[5:14]),
        "x " + "--".join(words[5:15]).upper(),
        " ".join(words[::-1]),
    ]
    report = collect_by_doc_id(
        contamination_report(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, [(1, generate_text(1, 30))]),
        )
    )
    assert [report[n]["spans"] for n in range(3)] == [[], [{"start": 1, "end": 11}], []]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    leaked_text = generate_text(1, 12)
    clean_text = generate_text(2, 20)
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, 7)
        for text in (leaked_text, clean_text)
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    benchmark_df = make_benchmark_df(spark, [(1, leaked_text)])
    report = (
        contamination_report(docs, benchmark_df).select("n_words", "n_hit").collect()
    )
    assert sorted(map(tuple, report)) == [(12, 12), (12, 12), (20, 0), (20, 0)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (None, clean_text),
        (7, clean_text),
    }


EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "!!"),
    (None, "same same"),
    (4, generate_text(0, 3000)),
    (5, generate_text(100, 12)),
]


@pytest.mark.parametrize("items", [[], EDGE_CASE_ITEMS], ids=["no items", "odd items"])
def test_edge_case_rows_match_brute_force(spark, items):
    report = contamination_report(
        make_edge_case_df(spark), make_benchmark_df(spark, items)
    )
    assert collect_by_doc_id(report) == brute_force(
        {row["doc_id"]: row["text"] for row in edge_case_rows()}, items
    )
    assert report.count() == len(edge_case_rows())
