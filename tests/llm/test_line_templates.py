import math
import re
from collections import Counter, defaultdict

import pytest

from pingtally.llm import queries
from pingtally.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
    spaced_words,
)


def split_segments(tokens: tuple) -> list[tuple]:
    suffix = tokens[2:]
    n_segments = len(tokens) - math.ceil(0.7 * len(tokens)) + 1
    boundaries = [len(suffix) * i // n_segments for i in range(n_segments + 1)]
    return [(i, suffix[boundaries[i] : boundaries[i + 1]]) for i in range(n_segments)]


def brute_force(texts: dict[int, str]) -> dict[int, list[int]]:
    lines, buckets = [], defaultdict(set)
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            if tokens := tuple(
                "<*>" if re.search("[0-9]", t) else t for t in spaced_words(line)
            ):
                lines.append(
                    (doc_id, line_no, tokens, len(line.encode()) / len(text.encode()))
                )
                buckets[len(tokens), tokens[:2]].add(tokens)
    templates, doc_ids_by_template = {}, defaultdict(set)
    for bucket in buckets.values():
        templates |= {tokens: tokens for tokens in bucket}
        segment_counts = Counter(
            segment for tokens in bucket for segment in split_segments(tokens)
        )
        variants = [
            tokens
            for tokens in bucket
            if max(map(segment_counts.get, split_segments(tokens))) > 1
        ]
        support = Counter(field for tokens in variants for field in enumerate(tokens))
        for tokens in variants:
            token_support = [support[field] for field in enumerate(tokens)]
            support_quantile = sorted(token_support, reverse=True)[
                math.ceil(0.7 * len(token_support)) - 1
            ]
            templates[tokens] = tuple(
                "<*>" if 2 * n <= support_quantile else t
                for t, n in zip(tokens, token_support)
            )
    for doc_id, _, tokens, _ in lines:
        doc_ids_by_template[templates[tokens]].add(doc_id)
    recurring_lines = defaultdict(list)
    for doc_id, line_no, tokens, byte_share in lines:
        doc_ids, n_constants = doc_ids_by_template[templates[tokens]], sum(
            t != "<*>" for t in templates[tokens]
        )
        if len({texts[n] for n in doc_ids}) >= (3 if n_constants >= 3 else 5):
            recurring_lines[doc_id].append(
                (line_no, byte_share * (texts[min(doc_ids)] == texts[doc_id]))
            )
    is_original = {
        n: sum(original_share for _, original_share in recurring_lines[n]) > 0.5
        for n in texts
    }
    return {
        n: [
            line_no
            for line_no, original_share in recurring_lines[n]
            if not (original_share and is_original[n])
        ]
        for n in texts
    }


def test_matches_brute_force_on_sample(spark, sample, sample_texts):
    result = collect_by_doc_id(queries.line_dedup(spark, sample))
    expected = brute_force(sample_texts)
    assert sum(map(len, expected.values())) > 100
    assert {doc_id: row["dropped_lines"] for doc_id, row in result.items()} == expected
    for doc_id, text in sample_texts.items():
        retained_lines = [
            line for n, line in enumerate(text.split("\n")) if n not in expected[doc_id]
        ]
        assert result[doc_id]["text"] == "\n".join(retained_lines)


def test_masks_numbers_and_names_as_wildcards_and_drops_matching_lines(
    spark, no_broadcasts
):
    def make_page(n: int) -> str:
        name = ("ann", "bo", "cy", "di", "ed")[n % 5]
        header = f"Posted on 2021-03-{n} by {name} in the forum"
        return f"{header}\n{generate_text(n, 40)}\n\nPosted on {generate_text(n, 6)}"

    docs = make_documents_df(spark, [make_page(n) for n in range(30)])
    templates = (
        find_recurring_lines(docs)
        .select("template", "n_documents")
        .distinct()
        .collect()
    )
    assert list(map(tuple, templates)) == [("Posted on <*> by <*> in the forum", 30)]
    cleaned = collect_by_doc_id(drop_recurring_lines(docs))
    assert [cleaned[n]["text"] for n in range(30)] == [
        make_page(n).split("\n", 1)[1] for n in range(30)
    ]


def test_template_ignores_whitespace_and_digit_position_within_token(spark):
    lines = ["Día 1 of the log", " Día  x2\tof the log \r", "Día\x0b😀3é of\x0cthe log"]
    docs = make_documents_df(
        spark, [f"{line}\n \t\n{generate_text(n, 30)}" for n, line in enumerate(lines)]
    )
    recurring_lines = find_recurring_lines(docs).select("line_no", "template").collect()
    assert list(map(tuple, recurring_lines)) == [(0, "Día <*> of the log")] * 3


def test_duplicate_documents_and_repeats_within_document_are_not_boilerplate(spark):
    texts = [f"{generate_text(1, 9)}\n{generate_text(2, 9)}"] * 5 + [
        "\n".join([generate_text(3, 9)] * 5)
    ]
    texts += [f"{generate_text(4, 9)}\n{generate_text(seed, 30)}" for seed in (5, 6)]
    assert all(
        not row.dropped_lines
        for row in drop_recurring_lines(make_documents_df(spark, texts)).collect()
    )


def test_original_document_retains_duplicated_passage(spark):
    passage = generate_text(1, 60)
    texts = [f"{passage}\n{generate_text(seed, 10)}" for seed in (2, 3, 4, 2)]
    cleaned = collect_by_doc_id(drop_recurring_lines(make_documents_df(spark, texts)))
    assert [cleaned[n]["dropped_lines"] for n in range(4)] == [[], [0], [0], []]


def test_short_lines_require_higher_document_frequency(spark):
    def get_first_line(n: int) -> str:
        return "Yes." if n < 4 else "Home" if n < 40 else ""

    docs = make_documents_df(
        spark, [f"{get_first_line(n)}\n{generate_text(n, 20)}" for n in range(600)]
    )
    assert {row.template for row in find_recurring_lines(docs).collect()} == {"Home"}


@pytest.mark.parametrize("n_unrelated, n_copies", [(0, 0), (2000, 0), (0, 2000)])
def test_drops_short_footers_regardless_of_corpus_size(spark, n_unrelated, n_copies):
    pages = [
        f"{generate_text(n, 20)}\nRead more\nAdvertisement\nPage {n} of 9"
        for n in range(5)
    ]
    other_texts = [generate_text(10 + n, 20) for n in range(n_unrelated)] + [
        f"{generate_text(5, 20)}\nBye"
    ] * n_copies
    cleaned = collect_by_doc_id(
        drop_recurring_lines(make_documents_df(spark, pages + other_texts))
    )
    expected = [generate_text(n, 20) for n in range(5)] + other_texts
    assert [cleaned[n]["text"] for n in range(len(expected))] == expected


def test_handles_document_with_many_lines(spark):
    lines = [
        f"Click here for offer {n}" if n % 2 else generate_text(n, 4)
        for n in range(60_000)
    ]
    texts = [f"{lines[1]}\n{generate_text(seed, 30)}" for seed in (1, 2)] + [
        "\n".join(lines)
    ]
    assert collect_by_doc_id(drop_recurring_lines(make_documents_df(spark, texts)))[2][
        "text"
    ] == "\n".join(lines[::2])


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_edge_case_df(spark)
    cleaned = drop_recurring_lines(docs)
    assert cleaned.columns == [*docs.columns, "dropped_lines"]
    assert collect_by_doc_id(cleaned) == {
        n: row | {"dropped_lines": []} for n, row in collect_by_doc_id(docs).items()
    }
    assert cleaned.count() == len(edge_case_rows())
