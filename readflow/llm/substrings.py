"""Substring deduplication: remove passages that occur more than once in a corpus, by level-wise doubling.

A word window can only be repeated if all of its n-grams are. Each window is therefore represented by its
*minimizer* (or witness): the n-gram with the smallest hash, which equal windows always share and adjacent windows
usually do. Windows whose minimizer is selected nowhere else are pruned. Only repeated minimizers are doubled in
length, until they span the whole window or no candidates remain. For 35 words the levels are 9, 18 and 35: the
first shuffles one row per 14 words, and only text that is almost certainly repeated reaches the last.

Each level is an aggregation that outputs only the minimizers seen *once*. This avoids skew: a passage shared by a
third of the corpus is reduced map-side and never becomes a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.kernels.batches import apply_kernel
from readflow.llm.kernels import windows
from readflow.llm.text import (
    KEY_COLUMNS,
    document_key,
    wrap_rows_with_key,
    map_texts,
    use_small_batches,
)
from readflow.sources.storage import materialize, scratch_scope

WINDOW = 35
FIRST_LENGTH = 9
_PASSAGE = [*KEY_COLUMNS, "start"]


def level_lengths(window: int, first_length: int) -> list[int]:
    """Return the minimizer length for each level, doubling from ``first_length`` up to ``window``."""
    if window < 1 or first_length < 1:
        raise ValueError("window and first_length must be at least one word")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, first_length: int = FIRST_LENGTH
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    All occurrences are removed, and matching uses the original input. Each row of ``docs`` (doc_id, text, ...) is
    returned with its deduplicated ``text``, ``n_words`` (before removal), ``n_removed``, and ``repeats``: the removed
    word spans as 0-based (first, n) pairs, which may overlap. Whitespace after a removed word is removed too.
    ``first_length`` only affects performance. Full windows are compared by a 128-bit hash.

    Null text stays null and has no words. Texts shorter than a window are unchanged, and long texts are searched in
    full. Duplicate rows count as repeats. A null doc_id is allowed. Empty input returns an empty DataFrame.
    """
    lengths = level_lengths(window, first_length)
    use_small_batches(docs.sparkSession)
    with scratch_scope(docs.sparkSession) as materialize_result:
        passages = docs.select(*document_key("text"), F.lit(0).alias("start"), "text")
        for level in range(1, len(lengths) + 1):
            passages = materialize(
                _survivors(passages.select(*_PASSAGE, "text"), window, lengths[:level]),
                "passages",
            )
            if passages.isEmpty():
                break
        span = F.struct(F.col("start").alias("first"), F.col("n_words").alias("n"))
        repeats = materialize_result(
            passages.groupBy(*KEY_COLUMNS).agg(
                F.sort_array(F.collect_set(span)).alias("repeats")
            ),
            "repeats",
        )

    deduplicated = map_texts(
        windows.cut_runs,
        "text string, n_words bigint, n_removed bigint",
        "row.text",
        "repeats",
    )
    joined = (
        wrap_rows_with_key(docs, "text")
        .join(repeats, KEY_COLUMNS, "left")
        .withColumn("cut", deduplicated)
    )
    updated_row = (
        F.col("row")
        .withField("text", F.when(F.col("row.text").isNotNull(), F.col("cut.text")))
        .withField("n_words", F.col("cut.n_words"))
        .withField("n_removed", F.col("cut.n_removed"))
        .withField("repeats", F.coalesce("repeats", F.array()))
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _survivors(passages: DataFrame, window: int, lengths: list[int]) -> DataFrame:
    """Run one pruning level on candidate passages and return the parts in which every window is still a candidate."""
    schema = "hash bigint, second_hash bigint, first int, n int"
    minimizers = apply_kernel(
        passages, windows.witnesses, schema, ["text"], window=window, lengths=lengths
    )
    singletons = (
        minimizers.groupBy("hash", "second_hash")
        .agg(
            F.count("*").alias("times"),
            *(F.min(name).alias(name) for name in (*_PASSAGE, "first", "n")),
        )
        .where("times = 1")
    )
    pruned_spans = singletons.groupBy(*_PASSAGE).agg(
        F.collect_list(F.struct("first", "n")).alias("cleared")
    )
    annotated = passages.join(pruned_spans, _PASSAGE, "left")
    schema = "start int, n_words int, text string"
    return apply_kernel(
        annotated, windows.surviving_passages, schema, ["cleared"], window=window
    )
