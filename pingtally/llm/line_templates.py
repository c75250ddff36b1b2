"""Removing boilerplate lines, also those with variable fields, by a log-template tree.

The tree has a fixed depth: a line goes down by its number of tokens and then by its leading tokens.
Tokens with a digit are wildcards from the start. Within a leaf, each token is counted at its
position, and those that are much rarer than the bulk of their line become wildcards too. What is
left is the line's template, and the lines of templates that recur across documents are dropped.

Each level is a count or a join, so the result does not depend on the order of the lines and no task
holds a whole leaf. Tokens are counted only for lines that could share a template with another line,
and from there on a line travels as a hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import stored, working_tables

WILDCARD = "<*>"

_WORD_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


@dataclass(frozen=True)
class TemplateRules:
    """How lines are generalised, and when a template recurs.

    Wildcards replace words only while ``constant_share`` of a line's tokens stay. A template recurs
    if ``min_documents`` different texts have it. One with fewer than ``telling_tokens`` constant
    tokens does that more easily by chance, and must also be in ``min_documents_if_short`` of them.
    Neither number depends on the size of the corpus.
    """

    leading_tokens: int = 2
    constant_share: float = 0.7
    min_documents: int = 3
    telling_tokens: int = 3
    min_documents_if_short: int = 5


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """One row per line of a recurring template: ``doc_id``, ``line_no`` from 0, and ``template``.

    ``n_documents`` counts the different texts with that template, so copies of a document do not
    make its lines boilerplate. ``is_first`` marks the text with the smallest id among them, and
    ``share`` is the line's part of the length of its text.
    """
    with working_tables(docs.sparkSession) as store:
        lines, generalised = _parse_lines(docs, rules, store)
        found = _match_recurring_templates(lines, generalised, rules, store)
        templates = store(
            generalised.select("key", "tokens")
            .union(lines.select("wording", "tokens"))
            .join(broadcast_if_small(store(found.select("key").distinct())), "key")
            .select("key", F.array_join("tokens", " ").alias("template"))
            .distinct()
        )
        return stored(found.join(templates, "key").drop("key"))


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """``docs`` without the lines of recurring templates; ``dropped_lines`` has their numbers.

    Lines end at a line feed. A text that is the first to have recurring lines that make up most of
    it is an original that others copied from: it keeps those lines, so that content is never lost
    from the corpus. Ties between such texts go to the smallest id.

    Null and empty texts and lines without a word stay as they are. Repeated rows and copies of a
    text all get the same result. Other columns pass through; one called ``dropped_lines`` is
    replaced. Texts of any length are read whole, and an empty table gives an empty result.
    """
    is_original = F.sum(F.when(F.col("is_first"), F.col("share"))) > 0.5
    borrowed = F.collect_set(F.when(~F.col("is_first"), F.col("line_no")))
    dropped = F.when(is_original, borrowed).otherwise(F.collect_set("line_no"))
    with working_tables(docs.sparkSession) as store:
        verdicts = stored(
            _match_recurring_templates(*_parse_lines(docs, rules, store), rules, store)
            .select("text_key", "line_no", "is_first", "share")
            .distinct()
            .groupBy("text_key")
            .agg(F.sort_array(dropped).alias("dropped"))
        )
    numbers = F.coalesce("dropped", F.array())
    lines = F.split("row.text", "\n")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    # Binding the lines to a lambda's argument splits the text once, and not once per line.
    text = F.when(F.size(numbers) > 0, F.transform(F.array(lines), without_dropped)[0])
    cleaned = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    return (
        docs.select(F.struct("*").alias("row"), _text_key())
        .join(
            broadcast_if_small(verdicts, 48 + 4 * F.size("dropped")), "text_key", "left"
        )
        .select(cleaned.withField("dropped_lines", numbers).alias("row"))
        .select("row.*")
    )


def _parse_lines(
    docs: DataFrame, rules: TemplateRules, store: Callable
) -> tuple[DataFrame, DataFrame]:
    """The lines of the leaves that enough texts reach, and the wordings that gain wildcards."""
    lines = _extract_lines(docs, rules)
    busy_leaves = store(
        lines.groupBy("leaf")
        .agg(F.count_distinct("text_key").alias("n_documents"))
        .filter(F.col("n_documents") >= rules.min_documents)
        .select("leaf")
    )
    lines = store(
        lines.join(broadcast_if_small(busy_leaves), "leaf", "left_semi")
        .withColumn("tokens", F.split(_mask_words_with_digits(F.col("words")), " "))
        .drop("words")
        .withColumns(
            {"wording": _token_hash(), "telling": _has_enough_constant_tokens(rules)}
        )
    )
    generalised = store(
        _infer_templates(
            store(_find_template_candidates(lines, rules, store)), rules, store
        ).withColumns(
            {"key": _token_hash(), "still_telling": _has_enough_constant_tokens(rules)}
        )
    )
    return lines, generalised.filter(F.col("key") != F.col("wording"))


def _match_recurring_templates(
    lines: DataFrame, generalised: DataFrame, rules: TemplateRules, store: Callable
) -> DataFrame:
    """The rows of ``recurring_lines``, with the hash of each template as ``key`` in its place."""
    changes = broadcast_if_small(generalised.select("wording", "key", "still_telling"))
    lines = store(
        lines.join(changes, "wording", "left").select(
            *("doc_id", "text_key", "line_no", "share"),
            F.coalesce("key", "wording").alias("key"),
            F.coalesce("still_telling", "telling").alias("telling"),
        )
    )
    recurring = store(
        lines.groupBy("key", "telling", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("key", "telling")
        .agg(
            F.count("*").alias("n_documents"),
            F.min(F.struct("doc_id", "text_key"))["text_key"].alias("first_text"),
        )
        .filter(F.col("n_documents") >= rules.min_documents)
        .filter(
            F.col("telling") | (F.col("n_documents") >= rules.min_documents_if_short)
        )
        .drop("telling")
    )
    return store(
        lines.join(broadcast_if_small(recurring, 64), "key")
        .withColumn("is_first", F.col("text_key") == F.col("first_text"))
        .drop("telling", "first_text")
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text")).alias("text_key")


def _token_hash() -> Column:
    return F.xxhash64("tokens")


def _has_enough_constant_tokens(rules: TemplateRules) -> Column:
    return F.size(F.array_remove("tokens", WILDCARD)) >= rules.telling_tokens


def _mask_words_with_digits(words: Column) -> Column:
    return F.regexp_replace(words, _WORD_WITH_DIGIT, WILDCARD)


def _normalize_whitespace(line: Column) -> Column:
    # Most lines already are, and finding that out is much cheaper than rewriting them.
    irregular = line.contains("  ") | line.rlike(r"[\t\x0B\f\r]")
    return F.trim(
        F.when(irregular, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _extract_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each line that has ``words``, and the leaf that it reaches. No line is split up for that."""
    gaps = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" ")))
    leading = _mask_words_with_digits(
        F.substring_index("words", " ", rules.leading_tokens)
    )
    return (
        docs.select("doc_id", _text_key(), F.octet_length("text").alias("size"), "text")
        .select("*", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            "doc_id",
            "text_key",
            "line_no",
            F.try_divide(F.octet_length("line"), "size").alias("share"),
            # As a generator's output, the words are not worked out again for each filter on them.
            F.explode(F.array(_normalize_whitespace(F.col("line")))).alias("words"),
        )
        .filter(F.col("words") != "")
        .withColumn("leaf", F.xxhash64(gaps, leading))
    )


def _min_constant_tokens(tokens: str, rules: TemplateRules) -> Column:
    """How many of a line's tokens must stay as they are."""
    return F.ceil(F.size(tokens) * rules.constant_share).cast("int")


def _find_template_candidates(
    lines: DataFrame, rules: TemplateRules, store: Callable
) -> DataFrame:
    """The distinct wordings that could share a template with another.

    Two such wordings differ in at most k tokens. Cut into k + 1 segments after their leading
    tokens, they therefore agree in a whole one. Unrelated prose hardly ever does, however busy its
    leaf is.
    """
    rest = F.size("tokens") - rules.leading_tokens
    pieces = F.size("tokens") - _min_constant_tokens("tokens", rules) + 1

    def segment(number: Column) -> Column:
        start, stop = (
            (rest.cast("long") * n / pieces).cast("int") for n in (number, number + 1)
        )
        tokens = F.slice("tokens", rules.leading_tokens + start + 1, stop - start)
        return F.xxhash64("leaf", number, tokens)

    hashes = F.explode(F.transform(F.sequence(F.lit(0), pieces - 1), segment))
    segments = lines.filter((rest > 0) & (pieces > 1)).select(
        "wording", hashes.alias("segment")
    )
    shared = store(
        segments.groupBy("segment")
        .agg((F.min("wording") < F.max("wording")).alias("shared"))
        .filter("shared")
    )
    alike = store(
        segments.join(broadcast_if_small(shared), "segment")
        .select("wording")
        .distinct()
    )
    found = lines.join(broadcast_if_small(alike), "wording")
    return (
        found.select("leaf", "tokens").distinct().withColumn("wording", _token_hash())
    )


def _infer_templates(
    wordings: DataFrame, rules: TemplateRules, store: Callable
) -> DataFrame:
    """The ``tokens`` of the template of each ``wording``."""
    fields = wordings.select(
        "leaf", "wording", F.posexplode("tokens").alias("position", "token")
    ).withColumn("field", F.xxhash64("leaf", "position", "token"))
    supports = store(
        fields.groupBy("field")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") > 1)
    )
    # The support that the most frequent ``constant_share`` of a line's tokens all reach.
    bulk = F.element_at(
        F.sort_array("fields.support", asc=False), _min_constant_tokens("fields", rules)
    )

    def generalised(field: Column) -> Column:
        return F.when(2 * field["support"] <= F.col("bulk"), WILDCARD).otherwise(
            field["token"]
        )

    return (
        fields.join(broadcast_if_small(supports), "field", "left")
        .fillna(1, "support")
        .groupBy("wording")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "support"))
            ).alias("fields")
        )
        .select("wording", "fields", F.explode(F.array(bulk)).alias("bulk"))
        .select("wording", F.transform("fields", generalised).alias("tokens"))
    )
