"""Detect benchmark passages in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with offsets. A document that contains the
window must contain all of its shingles, so the prefix filter only needs to join on the one that is
rarest in the corpus. Each occurrence of that shingle gives a candidate start position. Candidates
that fit within the document are then verified by exact word comparison.

Only the DataFrame API is used. A benchmark of typical size is broadcast, which avoids shuffling
document text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.llm.text import ALPHANUMERIC_WORD, lower_ascii, split_words
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import stored, working_tables

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per contaminated ``document``, with ``spans``, ``n_hit`` and ``item_ids``.

    ``document`` is a struct of ``doc_id`` and ``text_hash``, so rows with null or duplicate IDs are
    still matched on their own text.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. Matching ignores ASCII case and punctuation. ``spans`` are
    the zero-based word ranges [``start``, ``end``) covered by matching windows, and ``n_hit`` is
    their total length. ``item_ids`` holds the distinct IDs of the matched items as sorted strings.

    Null and empty texts never match. Items with a null ID still match but are omitted from
    ``item_ids``. Duplicate rows on either side count once, and other columns are ignored. Texts are
    never truncated, and ties in shingle frequency do not affect the result. If either input is
    empty, the result is empty.
    """
    texts = docs.select(_document_key(), "text")
    with working_tables(docs.sparkSession) as materialize:
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        shingles = materialize(_build_window_shingles(windows, shingle_words))
        widths = [row.width for row in shingles.select("width").distinct().collect()]
        shingle_keys = broadcast_if_small(
            materialize(shingles.select("shingle").distinct())
        )
        words = texts.select("document", _tokenize().alias("words"))
        occurrences = materialize(
            _build_shingles(words, "document", widths or [1]).join(
                shingle_keys, "shingle"
            )
        )
        prefixes = materialize(_select_rarest_shingles(shingles, occurrences))
        candidates = materialize(
            _find_candidate_positions(occurrences, broadcast_if_small(prefixes))
        )
        passages = _extract_passages(
            texts, broadcast_if_small(candidates, 32 * (2 + F.size("places")))
        )
        window_bytes = 48 + F.octet_length("window")
        window_keys = broadcast_if_small(
            materialize(windows.select("window").distinct()), window_bytes
        )
        hits = materialize(passages.join(window_keys, "window"))
        matched_items = (
            hits.select("document", "window")
            .distinct()
            .join(broadcast_if_small(windows, window_bytes), "window")
            .groupBy("document")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        )
        return stored(_merge_spans(hits).join(matched_items, "document"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``find_contamination`` results and ``n_words`` for all rows, including clean ones."""
    contaminated = find_contamination(docs, benchmark, **options)
    n_words = F.size(split_words("text", ALPHANUMERIC_WORD))
    return (
        docs.select(_document_key(), n_words.cast("long").alias("n_words"))
        .join(contaminated, "document", "left")
        .select("document.doc_id", "n_words", "spans", "n_hit", "item_ids")
        .fillna(0, "n_hit")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).select("document")
    rows = docs.select(_document_key(), F.struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(contaminated, 48), "document", "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _tokenize() -> Column:
    return split_words(lower_ascii("text"), ALPHANUMERIC_WORD)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize().alias("words")
    )
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    return (
        items.filter(length > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def _build_shingles(texts: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into shingle hashes with ``key``, ``n_words``, ``position``, ``width``."""
    shifted = (
        F.slice("words", 1 + n, F.size("words")).alias(f"_{n}")
        for n in range(max(widths))
    )

    def build_shingle(width: int) -> Column:
        words = [F.col(f"run._{n}") for n in range(width)]
        shingle = F.when(words[-1].isNotNull(), F.xxhash64(*words))
        return F.struct(F.lit(width).alias("width"), shingle.alias("shingle"))

    ngrams = F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    return texts.select(key, F.size("words").alias("n_words"), ngrams).select(
        key, "n_words", "position", F.inline(F.array(*map(build_shingle, widths)))
    )


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Build each window's shingles. A window shorter than ``shingle_words`` is a single shingle."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    return (
        _build_shingles(tokenized, "window", range(1, shingle_words + 1))
        .filter(F.col("width") == F.least("n_words", F.lit(shingle_words)))
        .filter(F.isnotnull("shingle"))
        .withColumnsRenamed({"n_words": "length", "position": "offset"})
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, deduplicated by shingle, offset and window length."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    return (
        shingles.join(frequencies, "shingle", "left")
        .fillna(0, "frequency")
        .groupBy("window", "length")
        .agg(F.min(F.struct("frequency", "shingle", "offset")).alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidate_positions(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    return (
        occurrences.join(prefixes, "shingle")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy("document")
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places"))
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the document passage at each candidate position."""

    def add_passage(candidate: Column) -> Column:
        words = F.slice("words", candidate["start"] + 1, candidate["length"])
        return candidate.withField("window", F.array_join(words, " "))

    return (
        texts.join(candidates, "document")
        # Wrap in explode so each text is tokenized once rather than once per candidate.
        .select(
            "document", "places", F.explode(F.array(_tokenize())).alias("words")
        ).select("document", F.inline(F.transform("places", add_passage)))
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return (
        hits.select("document", F.explode(covered_positions).alias("word"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("word")).alias("hit"))
        .select(
            "document",
            F.zip_with(find_boundaries(-1), find_boundaries(1), build_span).alias(
                "spans"
            ),
            F.size("hit").cast("long").alias("n_hit"),
        )
    )
