import random

import pytest

from pingtally.llm import queries
from pingtally.llm.licenses import Notice, scan_licenses
from tests.llm.support import (
    alphanumeric_words,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
)

BASE_LICENSE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def base_digest(text: str | None) -> dict:
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def assert_digests(result: dict[int, dict], texts: dict[int, str]) -> None:
    assert result.keys() == texts.keys() and any(
        row["n_base"] for row in result.values()
    )
    for doc_id, row in result.items():
        assert base_digest(texts[doc_id]).items() <= row.items()
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}


def test_finds_exact_phrases_in_sample(spark, sample, sample_texts):
    assert_digests(
        collect_by_doc_id(queries.license_notices(spark, sample)), sample_texts
    )


def test_finds_exact_phrases_among_near_misses(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *BASE_LICENSE_LABELS,
        "CC-BY",
        "cc",
        "by",
        "ccby",
        "all",
        "a",
        "All\nRights…",
        "rights reserve",
        "é",
        ".",
    ]
    texts = [
        None,
        *(rng.choice(" _").join(rng.choices(fragments, k=n % 12)) for n in range(500)),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_digests(
        collect_by_doc_id(queries.license_notices(spark, str(tmp_path))),
        dict(enumerate(texts)),
    )


def test_seed_based_search_matches_brute_force_edit_distance(spark):
    # Synthetic notices, deliberately corrupted for this test.
    rng = random.Random(0)
    phrase = "all rights reserved"

    def make_corrupted_notice(n_edits: int) -> str:
        text = phrase
        for _ in range(n_edits):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "x", "é", " "])
                + text[pos + rng.randrange(2) :]
            )
        return f"{generate_text(n_edits, n_edits % 2)} {text} {generate_text(9, n_edits % 3)}"

    texts = [make_corrupted_notice(n % 6) for n in range(900)]
    result = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts), [Notice("reserved", phrase, 2)])
    )
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        spans = (
            words[i:j] for i in range(len(words)) for j in range(i + 1, len(words) + 1)
        )
        min_distance = min(edit_distance(" ".join(span), phrase) for span in spans)
        assert [notice["edits"] for notice in result[doc_id]["notices"]] == [
            min_distance
        ][: min_distance <= 2], words


def test_span_offsets_refer_to_original_text(spark):
    text = f"Über 😀 {generate_text(1, 50_000)}. GNU  General\nPublic Licence, or (CC-BY-NC)."
    (row,) = scan_licenses(make_documents_df(spark, [text])).collect()
    assert [
        (notice.label, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ] == [
        ("gpl", "General\nPublic Licence", 1),
        ("cc-by", "CC-BY", 0),
        ("cc-by-nc", "CC-BY-NC", 0),
    ]
    assert (row.labels, row.score, row.notices[0].word) == (
        ["cc-by", "cc-by-nc", "gpl"],
        1,
        50_003,
    )


def test_rejects_notice_too_short_for_max_edit_distance(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [Notice("short", "a b", 2)])


def test_edge_case_rows_have_no_notices(spark):
    rows = scan_licenses(make_edge_case_df(spark)).collect()
    assert all((row.notices, row.labels, row.score) == ([], [], 0) for row in rows)
    word_counts = [len(alphanumeric_words(row["text"])) for row in edge_case_rows()]
    assert sorted(row.n_words for row in rows) == sorted(word_counts)
