"""Tests for the quality classifier, the toxicity model and the language identifier."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtally.llm import queries
from pingtally.llm.corpus import in_fold, sample_labelled_documents, read_table
from pingtally.llm.fitting import sigmoid
from pingtally.llm.language_id import fit_language_identifier, identify_languages
from pingtally.llm.quality_classifier import (
    fit_temperature,
    fit_quality_classifier,
    train_network,
)
from pingtally.llm.random_indexing import fit_word_contexts
from pingtally.llm.text import hash_strings
from pingtally.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    collect_by_doc_id,
    make_document_table,
    make_documents_df,
    make_labels_df,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize(
    "query, label, rare, fold, folds, least_f1",
    [
        (queries.quality_scores, "quality", 0, 0, 5, 0.97),
        (queries.toxicity_scores, "toxic", 1, 2, 4, 0.85),
    ],
)
def test_meets_minimum_f1_on_held_out_labels(
    spark, large_sample, query, label, rare, fold, folds, least_f1
):
    result = collect_by_doc_id(query(spark, large_sample))
    assert len(result) == read_table(spark, large_sample, "documents").count()
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = (
        read_table(spark, large_sample, "labels").filter(in_fold(fold, folds)).collect()
    )
    true_ids = {row.doc_id for row in labels if row[label] == rare}
    predicted_ids = {
        row.doc_id for row in labels if result[row.doc_id]["predicted"] == rare
    }
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least_f1
    )


@pytest.mark.parametrize(
    "query, fold, folds",
    [
        (queries.quality_scores, 0, 5),
        (queries.toxicity_scores, 2, 4),
        (queries.language_predictions, 2, 4),
    ],
)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample, tmp_path, query, fold, folds
):
    def corrupt_held_out(name: str, value):
        return F.when(in_fold(fold, folds), value).otherwise(F.col(name))

    labels = read_table(spark, sample, "labels")
    labels = labels.withColumns(
        {name: corrupt_held_out(name, 1 - F.col(name)) for name in ("quality", "toxic")}
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample, "documents").repartition(5)
    docs = docs.withColumns(
        {"lang": corrupt_held_out("lang", "xx"), "source": F.lit("other")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        query(spark, str(path)).select("doc_id", "score") for path in (sample, tmp_path)
    )
    assert dict(after.collect()) == pytest.approx(dict(before.collect()), abs=1e-6)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, ["copy"] * 4 + [generate_text(n, 5) for n in range(50)]
    )
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(200)] + [(5, 1), (6, None), (7, 9)]
    )
    assert (
        sample_labelled_documents(docs.filter("doc_id >= 4"), labels, 20).count() == 20
    )
    examples = dict(sample_labelled_documents(docs, labels, 100).collect())
    assert (
        len(examples) == 51
        and examples["copy"] == 0.5
        and examples[generate_text(3, 5)] == 1
    )


def test_words_with_same_context_get_similar_vectors(spark):
    texts = [
        "the cat purrs",
        "the kitten purrs",
        "some oil leaks",
        "some gas leaks",
    ] * 3
    contexts = fit_word_contexts(make_documents_df(spark, texts), max_words=100)
    keys = hash_strings(
        make_document_table(["cat", "kitten", "oil"])["text"].combine_chunks()
    )
    cat, kitten, oil = (
        contexts.vectors[list(contexts.keys).index(key)] for key in keys
    )
    assert cat @ kitten > 0.99 and cat @ oil < 0.5


def test_network_learns_xor():
    features = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    targets = np.array([0.0, 1, 1, 0])
    assert list(train_network(features, targets).logits(features) > 0) == [
        False,
        True,
        True,
        False,
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(2.5 * logits, targets) == pytest.approx(2.5, rel=0.1)


def test_locates_toxic_sentences_from_document_level_labels(spark):
    # "grobnik" is an insult made up for this test.
    rng = random.Random(0)
    vocabulary = generate_text(0, 60).split()

    def make_sentence(*extra_words: str) -> str:
        return (
            " ".join(
                rng.sample(
                    [*rng.sample(vocabulary, 6), *extra_words], 6 + len(extra_words)
                )
            )
            + "."
        )

    texts = [
        f"{make_sentence()} {make_sentence(*['grobnik'] * (n % 4 == 0))} {make_sentence()}"
        for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    model = fit_toxicity_model(make_documents_df(spark, texts), labels)

    toxic_text = (
        f"Über 😀 {make_sentence()}\nYou GROBNIK, you! {make_sentence()} Grobnik again"
    )
    clean_text = " ".join(make_sentence() for _ in range(20_000))
    docs = make_documents_df(spark, ["é", toxic_text, clean_text], partitions=1)
    result = collect_by_doc_id(
        docs.select("doc_id", model.assess("text").alias("v")).select("doc_id", "v.*")
    )
    spans = result[1]["offending"]
    assert [toxic_text[span["start"] : span["end"]] for span in spans] == [
        "You GROBNIK, you!",
        "Grobnik again",
    ]
    clean_prob = (1 - result[0]["score"]) * np.prod(
        [1 - span["score"] for span in spans]
    )
    assert (
        result[1]["score"] == pytest.approx(1 - clean_prob)
        and result[1]["n_sentences"] == 4
    )
    assert result[2]["score"] < 0.1 and not result[2]["offending"]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1), (1, 1)],
        [(n, n % 2) for n in range(-7, 101)] + [(100, 0), (None, 1), (4, None)],
    ],
    ids=["none", "only empty texts", "odd"],
)
def test_scores_edge_case_rows_regardless_of_labels(spark, labels):
    docs = make_edge_case_df(spark)
    labels_df = make_labels_df(spark, labels)
    quality = fit_quality_classifier(docs, labels_df).score("text")
    toxicity = fit_toxicity_model(docs, labels_df).assess("text")["score"]
    rows = docs.select("doc_id", F.array(quality, toxicity)).collect()
    scores = dict(rows)
    assert len(rows) == len(edge_case_rows()) and all(
        scores[n] == pytest.approx(pair) for n, pair in rows
    )
    assert all(0 <= score <= 1 for pair in scores.values() for score in pair)
    assert scores[0] == pytest.approx(scores[1])
    assert labels or all(
        pair == pytest.approx([0.5, 0.1], abs=1e-3) for pair in scores.values()
    )


def test_language_id_accuracy_on_held_out_texts(spark, sample):
    result = collect_by_doc_id(queries.language_predictions(spark, sample))
    held_out = read_table(spark, sample, "documents").filter(in_fold(2, 4)).collect()
    assert {n for n, row in result.items() if row["held_out"]} == {
        row.doc_id for row in held_out
    }
    assert (
        np.mean([result[row.doc_id]["lang_pred"] == row.lang for row in held_out])
        >= 0.99
    )


def predict_languages(
    spark, train_rows: list[tuple[str, str]], texts: list[str]
) -> list[tuple]:
    train_df = make_documents_df(
        spark, [{"lang": lang, "text": text} for lang, text in train_rows]
    )
    prediction_col = fit_language_identifier(train_df).identify("text")
    predictions = dict(
        make_documents_df(spark, texts).select("doc_id", prediction_col).collect()
    )
    return [tuple(predictions[doc_id]) for doc_id in range(len(texts))]


def test_language_id_prefers_known_words_then_backs_off_to_shorter_ngrams(spark):
    train_rows = [("a", "kalama kalami kalamo Éé"), ("b", "zuzu zuvu kalam")]
    texts = ["KALAM", "kalamu", "xzuvx", "xlax", "xvx", "ÉÉ", "kalami zuzu zuvu"]
    assert [lang for lang, _ in predict_languages(spark, train_rows, texts)] == list(
        "bababab"
    )


def test_ties_prefer_more_frequent_language_and_non_alphabetic_texts_are_undetermined(
    spark,
):
    train_rows = [
        ("c", "mm nn"),
        ("b", "oo pp"),
        ("a", "qq"),
        (None, "rr rr rr"),
        ("d", "123"),
    ]
    predictions = predict_languages(spark, train_rows, ["日本", "12 — 34 😀", "", None])
    assert predictions == [("b", pytest.approx(1 / 3))] + [("und", 0)] * 3
    assert predict_languages(spark, [], ["word"]) == [("und", 0)]


def test_singleton_word_in_high_resource_language_is_in_vocabulary(spark, tmp_path):
    rows = [
        {"lang": "a", "text": "kala " * 1_200_000 + "zuzuzu"},
        {"lang": "b", "text": "zuzu zuzuz uzuzu"},
        {"lang": None, "text": "zuzuzu"},
    ]
    train_ids = (n for n in range(100) if zlib.crc32(str(n).encode()) % 4 != 2)
    rows = [row | {"doc_id": doc_id} for row, doc_id in zip(rows, train_ids)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_doc_id(queries.language_predictions(spark, str(tmp_path)))
    assert [result[row["doc_id"]]["lang_pred"] for row in rows] == ["a", "b", "a"]


@pytest.mark.parametrize("n_languages, min_share", [(3, 0.3), (3, 2.0), (0, 0.3)])
def test_join_based_language_id_matches_full_model(
    spark, no_broadcasts, n_languages, min_share
):
    train_rows = [
        ("a", "kalama kalami kalamo Éé zuzu"),
        ("b", "zuzu zuzu zuvu kalam"),
        ("c", "one"),
    ]
    train_df = make_documents_df(
        spark, [{"lang": lang, "text": text} for lang, text in train_rows[:n_languages]]
    )
    texts = [
        "KALAM",
        "kalamu",
        "xzuvx",
        "xlax",
        "xvx",
        "日本",
        "kalami kalami zuzu zuvu",
    ]
    docs = make_documents_df(
        spark, [*texts, "", None, "12", *({"doc_id": None, "text": t} for t in texts)]
    )
    prediction_col = fit_language_identifier(train_df).identify("text")
    full_model_df = docs.select("doc_id", prediction_col.alias("guess")).select(
        "doc_id", "guess.*"
    )
    joined_df = identify_languages(docs, train_df, min_share)
    expected, actual = (
        df.orderBy(*df.columns).collect() for df in (full_model_df, joined_df)
    )
    assert list(map(tuple, actual)) == [
        (n, lang, pytest.approx(s)) for n, lang, s in expected
    ]


def test_language_id_handles_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    predictions = docs.select(
        "doc_id", fit_language_identifier(docs).identify("text")["lang"]
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    assert {doc_id for doc_id, lang in predictions if lang != "en"} == {0, 1, 2, 3, 5}
