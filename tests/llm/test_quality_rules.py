from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtally.llm import queries
from pingtally.llm.corpus import read_table
from pingtally.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
    spaced_words,
)


def compute_base_metrics(text: str | None) -> dict:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_base_metrics(result: dict[int, dict], texts: dict[int, str]) -> None:
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert compute_base_metrics(text).items() <= result[doc_id].items()
        assert not (result[doc_id]["base_failed"] and result[doc_id]["kept"])


def with_stop_words(seed: int, *stop_words: str) -> str:
    return " ".join(
        f"{word} {stop_words[n % 2]}"
        for n, word in enumerate(generate_text(seed, 90).split())
    )


def test_computes_base_metrics_and_filters_low_quality_sample_docs(
    spark, sample, sample_texts
):
    result = collect_by_doc_id(queries.quality_rules(spark, sample))
    assert_base_metrics(result, sample_texts)
    confusion_matrix = Counter(
        (row.quality, result[row.doc_id]["kept"])
        for row in read_table(spark, sample, "labels").collect()
        if not result[row.doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_uses_declared_language_profile_or_falls_back_to_nearest(spark):
    rows = [{"text": with_stop_words(n, "the", "of"), "lang": "en"} for n in range(10)]
    rows += [
        {"text": with_stop_words(n, "der", "und"), "lang": "de"} for n in range(10, 20)
    ]
    profiles = build_language_profiles(make_documents_df(spark, rows))
    german = with_stop_words(99, "der", "und")
    cases = [{"text": german, "lang": lang} for lang in ("de", "en", None, "xx")]
    cases += [
        {"text": german.upper(), "lang": "de"},
        {"text": german[:100], "lang": "de"},
    ]
    result = collect_by_doc_id(
        evaluate_quality(make_documents_df(spark, cases), profiles)
    )
    assert [result[n]["reference"] for n in range(6)] == [
        "de",
        "en",
        "de",
        "de",
        "de",
        "de",
    ]
    assert [result[n]["kept"] for n in range(6)] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    distance_to_uniform = (1.5 - 0.75 * np.log2(3)) ** 0.5
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        [0, 1, distance_to_uniform]
    )


def test_word_frequency_ties_are_broken_alphabetically(spark):
    (profile,) = build_language_profiles(
        make_documents_df(spark, ["d c b a c"]), common_words=2
    )
    assert dict(zip([*profile.words, None], profile.word_shares)) == {
        "c": 0.4,
        "a": 0.2,
        None: 0.4,
    }


@pytest.mark.parametrize("learn", [True, False])
def test_edge_case_rows_with_and_without_language_profiles(spark, learn):
    docs = make_edge_case_df(spark)
    result_df = evaluate_quality(
        docs, build_language_profiles(docs.filter(F.lit(learn)))
    )
    assert_base_metrics(
        collect_by_doc_id(result_df),
        {row["doc_id"]: row["text"] for row in edge_case_rows()},
    )
    assert [row.kept for row in result_df.filter("doc_id = 100").collect()] == [
        True,
        True,
    ]
