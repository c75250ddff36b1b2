import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingtally.llm.text import (
    ALPHANUMERIC_WORD,
    TokenizedTexts,
    code_points,
    map_chunks,
    apply_text_udf,
)
from tests.llm.support import (
    alphanumeric_words,
    make_documents_df,
    generate_text,
    spaced_words,
)

TEXTS = st.lists(st.text("aZ9 .\n\t\x00_éÉ日😀 ", max_size=12), max_size=6)


def to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        words[start:stop] for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert to_word_lists(TokenizedTexts(sliced, lower=False)) == list(
        map(spaced_words, texts)
    )
    assert to_word_lists(TokenizedTexts(sliced, ALPHANUMERIC_WORD)) == list(
        map(alphanumeric_words, texts)
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_code_points_round_trip(texts):
    points, offsets = code_points(pa.array(texts, pa.string()))
    assert [
        "".join(map(chr, points[a:b])) for a, b in zip(offsets, offsets[1:])
    ] == texts


def test_map_chunks_processes_every_text_without_splitting(spark):
    texts = [generate_text(seed, seed) for seed in range(40)]
    result_df = map_chunks(
        make_documents_df(spark, texts),
        lambda chunk: {"t": chunk["text"]},
        "t string",
        100,
    )
    assert sorted(row.t for row in result_df.collect()) == sorted(texts)


def test_invalid_utf8_is_replaced_before_reaching_udf(spark):
    # Synthetic bytes, deliberately corrupted for this test.
    invalid_utf8 = F.unhex(F.lit("61FF62")).cast("string")
    assert (
        spark.range(1)
        .select(apply_text_udf(lambda t: t, "string", invalid_utf8))
        .first()[0]
        == "a�b"
    )
