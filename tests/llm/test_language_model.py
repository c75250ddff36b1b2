import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtally.llm import queries
from pingtally.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    build_block_ngrams,
)
from pingtally.llm.language_model import score_texts
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    ascii_lower,
    make_edge_case_df,
    edge_case_rows,
    spaced_words,
)


def brute_force(
    rows: list[tuple], order: int, prior_strength: float = 1000.0
) -> dict[int, dict]:
    """Score ``(doc_id, text, is_train)`` rows directly with the n-gram interpolation formula."""

    def extract_ngrams(text):
        tokens = ["", *spaced_words(ascii_lower(text)), ""]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for _, text, is_train in rows
        if is_train
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    smoothed_total = len(train_ngrams) + 0.1 * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def estimate_prob(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / smoothed_total
        return (counts[ngram] + prior_strength * estimate_prob(ngram[1:])) / (
            counts[ngram[:-1]] + prior_strength
        )

    return {
        doc_id: {
            "n_tokens": len(ngrams := extract_ngrams(text)),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": len(train_ngrams),
            "base_score": math.fsum(
                math.log10(estimate_prob(ngram[-1:])) for ngram in ngrams
            ),
            "score": math.fsum(math.log10(estimate_prob(ngram)) for ngram in ngrams),
        }
        for doc_id, text, _ in rows
    }


def assert_scores(result: dict[int, dict], expected: dict[int, dict]) -> None:
    assert result.keys() == expected.keys()
    for doc_id, expected_row in expected.items():
        assert {name: result[doc_id][name] for name in expected_row} == pytest.approx(
            expected_row, rel=1e-9
        )


def test_sample_scores_match_brute_force_and_beat_unigram_on_held_out_texts(
    spark, sample, sample_texts
):
    rows = [
        (n, text, zlib.crc32(str(n).encode()) % 10 != 0)
        for n, text in sample_texts.items()
    ]
    result = collect_by_doc_id(queries.language_model_scores(spark, sample))
    assert_scores(result, brute_force(rows, order=3))
    assert all(result[n]["held_out"] != is_train for n, _, is_train in rows)
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in result.values()
            if row["held_out"]
        )
        > 0
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_each_ngram_order_matches_brute_force_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    lengths = [0, 1, 2, 3, 255, 256, 257, 900] * 4
    texts = [
        " ".join(rng.choices("aAbc", k=length)) + " z" * (length == 3)
        for length in lengths
    ]
    docs = make_documents_df(spark, texts)
    is_train = F.col("doc_id") % 4 != 3
    scores = score_texts(docs, is_train, order, 2.0, block_bytes=700, shard_grams=900)
    rows = [(n, text, n % 4 != 3) for n, text in enumerate(texts)]
    assert_scores(collect_by_doc_id(scores), brute_force(rows, order, 2.0))


def test_scores_block_without_higher_order_ngrams(spark):
    scores = score_texts(make_documents_df(spark, ["", None]), order=4)
    assert_scores(
        collect_by_doc_id(scores), brute_force([(0, "", True), (1, None, True)], 4)
    )


def test_transition_probabilities_sum_to_one():
    tokens = np.array(
        [END_TOKEN, *np.random.default_rng(0).integers(0, 6, 80), END_TOKEN], np.int32
    )
    levels = build_block_ngrams(
        tokens, np.arange(len(tokens)) > 0, np.arange(7), order=3
    )
    unigram_probs = (levels[0].seen + 0.1) / (len(tokens) - 1 + 0.7)
    automaton = BackoffAutomaton(
        levels, [level.seen for level in levels], unigram_probs, 3.0
    )
    for state in range(len(automaton.fallbacks)):
        is_end_state = state > 7 and levels[1].token[state - 8] == END_TOKEN
        _, log_probs = automaton.step(np.full(7, state), np.arange(7))
        assert is_end_state or (10**log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("learn", [True, False])
def test_scores_edge_case_rows_with_and_without_training_data(spark, learn):
    scores = score_texts(
        make_edge_case_df(spark), F.lit(learn) & (F.col("doc_id") >= 0)
    )
    doc_ids = [row["doc_id"] for row in edge_case_rows()]
    rows = [
        (n, row["text"], learn and n not in (None, -7))
        for n, row in zip(doc_ids, edge_case_rows())
    ]
    assert_scores(collect_by_doc_id(scores), brute_force(rows, order=3))
    assert scores.count() == len(rows)
