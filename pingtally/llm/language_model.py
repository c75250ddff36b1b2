"""Score texts with a distributed n-gram language model trained on the whole corpus.

1. Encode the texts as blocks of token IDs and materialize them.
2. Shuffle each block's distinct n-grams and their training counts to shards by hash.
3. Aggregate the counts in each shard and return the corpus totals to the requesting blocks.
4. For each block, build only the part of the backoff automaton it needs and score its texts.

No single machine has to hold the full model. Shards are partitioned by hash range and a block
requests each n-gram once, so frequent words cause no skew. Nothing is pruned or broadcast. N-grams
are shuffled as packed arrays, a third of the size of rows. Steps 2 and 3 run for one n-gram length
at a time, so only that length's n-grams are on disk, regardless of the model order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    build_block_ngrams,
)
from pingtally.llm.text import TokenizedTexts, hash_strings, map_chunks
from pingtally.models.shipping import register_pickle_by_value
from pingtally.sinks.scratch import stored, working_tables

register_pickle_by_value(__name__)

ADDITIVE_SMOOTHING = 0.1

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = """doc_ids array<long>, learned array<boolean>, lengths array<long>, size long,
    stream binary, token_keys binary"""
_COUNT_REQUEST_SCHEMA = "shard long, block long, length long, keys binary, seen binary"
_COUNT_RESPONSE_SCHEMA = "shard long, block long, length long, counts binary, tokens long, distinct_tokens long"
_SCORE_SCHEMA = """doc_id long, learned boolean, n_tokens long, n_known long,
    base_score double, score double"""


def score_texts(
    docs: DataFrame,
    learn_from: Column | bool = True,
    order: int = 3,
    prior_strength: float = 1000.0,
    block_bytes: int = 4 << 20,
    shard_grams: int = 2_000_000,
) -> DataFrame:
    """Score every row of ``docs`` with a model trained on the rows where ``learn_from`` is true.

    Each text is tokenized into words, with A-Z lower-cased, plus one end token. The result has
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram log10 probability, with additive smoothing of 0.1 and a single
    out-of-vocabulary class), ``score`` (log10 probability using n-grams up to ``order``) and its
    ``perplexity``. ``block_bytes`` and ``shard_grams`` control task size and do not affect the
    result. N-grams are identified by 64-bit hashes.

    A null or empty text consists of just the end token. A null ``learn_from`` is treated as false,
    and all scores are 0 if there is no training data. Duplicate rows are each counted and scored,
    ``doc_id`` is only passed through, and other columns are ignored. Texts are never truncated, and
    empty input returns an empty result.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("the order and the prior's strength must be positive")
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(learn_from).eqNullSafe(True).alias("learned"),
        "text",
    )
    with working_tables(spark) as materialize:
        blocks = map_chunks(texts, _encode_block, _BLOCK_SCHEMA, block_bytes)
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        n_blocks, total_size = blocks.agg(F.count("*"), F.sum("size")).first()
        shards = max(shuffle_partitions, math.ceil((total_size or 0) / shard_grams))
        with _enable_shuffle_cleanup(spark):
            responses_by_length = [
                materialize(_count_ngrams(blocks, length + 1, shards))
                for length in range(order)
            ]
        responses = reduce(DataFrame.union, responses_by_length)
        train_tokens, vocab_size = (
            responses.agg(F.sum("tokens"), F.sum("distinct_tokens")).fillna(0).first()
        )
        smoothed_total = train_tokens + ADDITIVE_SMOOTHING * (vocab_size + 1)

        def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _score_block(
                block.to_pylist()[0],
                block_responses,
                order,
                smoothed_total,
                prior_strength,
            )

        n_partitions = max(shuffle_partitions, n_blocks // 4)
        scores = stored(
            blocks.repartition(n_partitions, "block")
            .groupBy("block")
            .cogroup(responses.repartition(n_partitions, "block").groupBy("block"))
            .applyInArrow(score_group, _SCORE_SCHEMA)
        )
    return scores.withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _count_ngrams(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    """Return corpus-wide counts for each block's n-grams of the given length."""
    return (
        blocks.mapInArrow(
            partial(_build_count_requests, length, shards), _COUNT_REQUEST_SCHEMA
        )
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA)
    )


def _encode_block(chunk: pa.RecordBatch) -> dict:
    tokenized = TokenizedTexts(chunk["text"])
    stream = np.insert(tokenized.codes + 1, tokenized.bounds, END_TOKEN)
    token_keys = np.append(
        hash_strings(pa.array([""])), hash_strings(tokenized.vocabulary)
    )
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
        "learned": pa.ListArray.from_arrays([0, len(chunk)], chunk["learned"]),
        "lengths": [tokenized.counts + 1],
        "size": [len(stream)],
        "stream": [_pack(stream)],
        "token_keys": [_pack(token_keys)],
    }


def _decode_block(block: dict, order: int) -> tuple[np.ndarray, list]:
    stream = _unpack(block["stream"]).astype(np.int32)
    train_mask = np.insert(np.repeat(block["learned"], block["lengths"]), 0, False)
    return stream, build_block_ngrams(
        stream, train_mask, _unpack(block["token_keys"]), order
    )


def _build_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted n-gram keys of the given length and their training counts per block and shard."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        for level in _decode_block(block, length)[1][length - 1 :]:
            sort_indices = np.argsort(level.key)
            keys, train_counts = level.key[sort_indices], level.seen[sort_indices]
            shard_ids, offsets = np.unique(
                (keys >> 32) * shards >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": np.full(len(shard_ids), block["block"]),
                    "length": np.full(len(shard_ids), length),
                    "keys": [
                        _pack(np.diff(part, prepend=0))
                        for part in np.split(keys, offsets[1:])
                    ],
                    "seen": [
                        _pack(part) for part in np.split(train_counts, offsets[1:])
                    ],
                }
            )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Return corpus-wide counts per request, with the shard's unigram totals in the first row."""
    request_keys = [np.cumsum(_unpack(keys.as_py())) for keys in questions["keys"]]
    sizes = [len(keys) for keys in request_keys]
    key_codes, _ = pd.factorize(np.concatenate(request_keys))
    train_counts = np.concatenate(
        [_unpack(packed.as_py()) for packed in questions["seen"]]
    )
    counts = np.bincount(key_codes, train_counts).astype(np.int64)
    unigram_counts = counts[
        pd.unique(key_codes[np.repeat(questions["length"].to_numpy() == 1, sizes)])
    ]
    is_first_row = np.arange(len(sizes)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("shard", "block", "length")},
            "counts": [
                _pack(part)
                for part in np.split(counts[key_codes], np.cumsum(sizes)[:-1])
            ],
            "tokens": is_first_row * unigram_counts.sum(),
            "distinct_tokens": is_first_row * np.count_nonzero(unigram_counts),
        }
    )


def _score_block(
    block: dict,
    responses: pa.Table,
    order: int,
    smoothed_total: float,
    prior_strength: float,
) -> pa.Table:
    stream, levels = _decode_block(block, order)
    sorted_responses = sorted(responses.to_pylist(), key=lambda row: row["shard"])
    counts = [np.empty_like(level.seen) for level in levels]
    for length, level in enumerate(levels, start=1):
        shard_counts = [
            _unpack(row["counts"])
            for row in sorted_responses
            if row["length"] == length
        ]
        counts[length - 1][np.argsort(level.key)] = np.concatenate(shard_counts)
    unigram_probs = (counts[0] + ADDITIVE_SMOOTHING) / smoothed_total
    automaton = BackoffAutomaton(levels, counts, unigram_probs, prior_strength)
    doc_offsets = np.cumsum([1, *block["lengths"][:-1]])
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "learned": block["learned"],
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(
                (counts[0] > 0)[stream], doc_offsets, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(unigram_probs)[stream], doc_offsets),
            "score": np.add.reduceat(automaton.traverse(stream), doc_offsets),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, grouping bytes by significance so small values compress well."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.flatten().view("<i8")
