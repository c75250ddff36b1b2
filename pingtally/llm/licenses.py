"""Detect short license notices in texts, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so every occurrence contains at least one
seed unchanged. A single Aho-Corasick pass finds all seeds, and fuzzy matching with a bounded edit
distance then checks only a small window around each hit. The scan needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pingtally.llm.text import ALPHANUMERIC_WORD, apply_text_udf
from pingtally.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


# Common license phrases. Those whose meaning could change with one edit must match exactly.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "apache software license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1.0"),
    Notice("gfdl", "free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

_SCAN_SCHEMA = """struct<n_words: long, notices: array<struct<
    label: string, phrase: string, word: long, start: long, end: long,
    edits: int, similarity: double
>>>"""
_SEPARATOR_TO_SPACE = bytes(
    byte if re.match(ALPHANUMERIC_WORD, chr(byte)) else 32 for byte in range(256)
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``labels`` and ``score`` per row of ``docs``.

    Texts and phrases are compared as word sequences, with A-Z lower-cased and punctuation ignored,
    and matches align to word boundaries. Each entry in the ``notices`` column has a label, a phrase,
    the index of its first ``word``, its ``start`` and exclusive ``end`` offsets in code points (all
    zero-based), the number of ``edits``, and the resulting ``similarity``. ``labels`` is distinct
    and sorted, and ``score`` is the highest similarity.

    A null or empty text has no words, no notices and a score of 0. When matches of the same phrase
    overlap, the one with the fewest edits is kept, with ties going to the earliest; exact matches
    are all kept. Duplicate rows produce duplicate results, and columns other than ``doc_id`` and
    ``text`` are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    for notice in notices:
        if (
            not 0
            <= notice.max_edits
            < len("".join(_normalize_text(notice.phrase).split(" ")))
        ):
            raise ValueError(f"{notice.phrase!r} cannot have {notice.max_edits} edits")
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(notices)
        return pa.array([scanner.scan(text) for text in texts.to_pylist()], arrow_type)

    scan_results = docs.select(
        "doc_id", apply_text_udf(scan_batch, _SCAN_SCHEMA, "text").alias("scan")
    )
    return scan_results.select(
        "doc_id",
        "scan.*",
        F.array_sort(F.array_distinct("scan.notices.label")).alias("labels"),
        F.coalesce(F.array_max("scan.notices.similarity"), F.lit(0.0)).alias("score"),
    )


def _normalize_text(text: str) -> str:
    """Lower-case A-Z and replace each separator with a space, preserving character offsets."""
    return text.encode().lower().translate(_SEPARATOR_TO_SPACE).decode()


def _tokenize(text: str) -> list[bytes]:
    return text.encode().lower().translate(_SEPARATOR_TO_SPACE).split()


class _Scanner:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.phrases = [
            b" ".join(_tokenize(notice.phrase)).decode() for notice in notices
        ]
        positions_by_seed = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            n_seeds = notice.max_edits + 1
            for start, stop in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                positions_by_seed[phrase[start:stop]].append((notice_idx, stop - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()

    def scan(self, text: str) -> dict:
        words = _tokenize(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = defaultdict(set)
        for seed_end, positions in self.seeds.iter(normalized) if self.notices else ():
            for notice_idx, end_in_phrase in positions:
                candidates[notice_idx].add(seed_end - end_in_phrase)
        matches = sorted(
            (*match, notice_idx)
            for notice_idx, starts in candidates.items()
            for match in _remove_overlaps(
                self._verify(notice_idx, normalized, start) for start in starts
            )
        )
        return {
            "n_words": len(words),
            "notices": self._spans(text, matches) if matches else [],
        }

    def _verify(
        self, notice_idx: int, normalized: str, start: int
    ) -> tuple[int, int, int] | None:
        """Return ``(start, end, edits)`` for the phrase's best match near ``start``, or None."""
        phrase = self.phrases[notice_idx]
        for edits in range(self.notices[notice_idx].max_edits + 1):
            pattern = f"(?<= )(?:{regex.escape(phrase)}){{e<={edits}}}(?= )"
            window_start = max(start - edits - 1, 0)
            window_end = start + len(phrase) + edits + 1
            if match := regex.search(pattern, normalized[window_start:window_end]):
                return window_start + match.start(), window_start + match.end(), edits
        return None

    def _spans(self, text: str, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        word_spans = [
            word.span() for word in re.finditer("[^ ]+", _normalize_text(text))
        ]
        normalized_offsets = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        spans = []
        for start, end, edits, notice_idx in matches:
            first = bisect_right(normalized_offsets, start) - 1
            last = bisect_right(normalized_offsets, end) - 1
            spans.append(
                {
                    "label": self.notices[notice_idx].label,
                    "phrase": self.notices[notice_idx].phrase,
                    "word": first,
                    "start": word_spans[first][0],
                    "end": word_spans[last][1],
                    "edits": edits,
                    "similarity": 1 - edits / len(self.phrases[notice_idx]),
                }
            )
        return spans


def _remove_overlaps(
    matches: Iterable[tuple[int, int, int] | None],
) -> list[tuple[int, int, int]]:
    selected = []
    for start, end, edits in sorted(set(filter(None, matches))):
        if not selected or start >= selected[-1][1] or edits == selected[-1][2] == 0:
            selected.append((start, end, edits))
        elif edits < selected[-1][2]:
            selected[-1] = (start, end, edits)
    return selected
