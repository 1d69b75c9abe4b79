"""Heuristic quality rules, applied as a short-circuit cascade that runs entirely in the JVM without a shuffle.

A document is kept if no rule rejects it, regardless of rule order. The order does affect the cost, because rejected
documents skip the remaining rules. Each rule is therefore profiled on a sample, and the cascade is built greedily by
repeatedly picking the rule with the most rejections per unit of time on the remaining documents
(Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.llm.text import WORD, bind, word_count, words
from readflow.sources.storage import materialize, scratch_scope

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPEAT_WINDOW = 5


@dataclass(frozen=True, eq=False)
class CascadeStep:
    """A named quality rule. ``rejects`` is true for rows that fail it; null is treated as false."""

    name: str
    rejects: Column


@dataclass(frozen=True, eq=False)
class Step:
    """A rule in a planned cascade, with its rejection rate and mean cost on the sampled documents that reach it."""

    rule: CascadeStep
    rejected_share: float
    nanoseconds: float


def text_measures(text: Column | str = "text") -> dict[str, Column]:
    """Return text metrics as independent column expressions, so unused metrics are never computed.

    - n_words and word_chars: words, and code points in words
    - n_symbols: characters in ``SYMBOLS``
    - n_lines and n_dup_lines: non-blank lines, and those that duplicate an earlier line
    - n_repeat_words: words covered by repeated 5-word windows, including the first occurrence
    - n_stutters: words immediately followed by the same word
    - n_non_letters: code points in words that are neither letters nor combining marks
    - n_capitals: uppercase letters
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": word_count(text),
        "word_chars": F.length(text) - _count_ascii(text, WHITE_SPACE),
        "n_symbols": _count_ascii(text, SYMBOLS),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": bind(
            words(text), lambda arr: bind(_word_windows(arr), _count_repeated_words)
        ),
        "n_stutters": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s++(?=\1(?!\S))")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return {name: metric.cast("bigint") for name, metric in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> list[CascadeStep]:
    """Return the rules that apply to any corpus: at least 10 words, with at most 20% in repeated windows."""
    return [
        CascadeStep("too_few_words", metrics["n_words"] < 10),
        CascadeStep(
            "repeated_phrases",
            100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
        ),
    ]


def prose_rules(metrics: Mapping[str, Column] | None = None) -> list[CascadeStep]:
    """Return the base rules plus rules for prose in scripts that separate words with spaces.

    Pass precomputed columns in ``metrics`` to avoid recomputing them.
    """
    metrics = {**text_measures(), **(metrics or {})}
    return [
        *base_rules(metrics),
        CascadeStep("symbols", 100 * metrics["n_symbols"] > 30 * metrics["n_words"]),
        CascadeStep(
            "repeated_lines", 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"]
        ),
        CascadeStep(
            "word_length",
            ~F.try_divide(metrics["word_chars"], metrics["n_words"]).between(2, 15),
        ),
        CascadeStep(
            "stuttering", 100 * metrics["n_stutters"] > 40 * metrics["n_words"]
        ),
        CascadeStep(
            "few_letters", 100 * metrics["n_non_letters"] > 50 * metrics["word_chars"]
        ),
        CascadeStep(
            "shouting", 100 * metrics["n_capitals"] > 50 * metrics["word_chars"]
        ),
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[CascadeStep],
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[Step]:
    """Order the rules by rejections per unit cost, measured on a random sample of about ``sample_rows`` documents.

    Only one aggregate row per pass/fail pattern is collected to the driver. Rules that reject nothing go last,
    cheapest first. If the sample is empty, the input order is preserved.
    """
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
    cases = [
        F.when(F.col("rule_no") == i, rule.rejects) for i, rule in enumerate(rules)
    ]
    # Each rule is timed in a separate row. This relies on struct fields being evaluated in order.
    trial = F.struct(
        clock.alias("before"),
        F.coalesce(*cases, F.lit(False)).alias("rejects"),
        clock.alias("after"),
    )
    with scratch_scope(docs.sparkSession):
        # Unlike DataFrame.sample, a filter is applied before the columns of docs are computed.
        sample = materialize(
            docs.where(F.rand(seed) * docs.count() < sample_rows), "sample"
        )
        trials = (
            sample.withColumn("sample_no", F.monotonically_increasing_id())
            .withColumn("rule_no", F.explode(F.lit(list(range(len(rules))))))
            .select("sample_no", "rule_no", trial.alias("trial"))
            .groupBy("sample_no")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rule_no, trial.rejects, trial.after - trial.before AS ns))) t"
                )
            )
        )
        timings = F.array(*(F.sum(F.col("t")[i]["ns"]) for i in range(len(rules))))
        patterns = (
            trials.groupBy(F.col("t.rejects"))
            .agg(F.count("*").alias("n_docs"), timings.alias("ns"))
            .collect()
        )

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_docs = max(1, sum(pattern.n_docs for pattern in patterns))
        reject_rates = {
            i: sum(row.n_docs for row in patterns if row.rejects[i]) / n_docs
            for i in remaining
        }
        costs = {
            i: max(1.0, sum(row.ns[i] for row in patterns) / n_docs) for i in remaining
        }
        best_index = max(
            remaining, key=lambda i: (reject_rates[i] / costs[i], -costs[i])
        )
        steps.append(
            Step(rules[best_index], reject_rates[best_index], costs[best_index])
        )
        remaining.remove(best_index)
        patterns = [pattern for pattern in patterns if not pattern.rejects[best_index]]
    return steps


def apply_cascade(docs: DataFrame, cascade: Sequence[Step]) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the row) and ``kept`` (true if no rule does).

    Supports streaming DataFrames. Rule order never affects ``kept``, but affects ``rejected_by`` if several rules fail.
    """
    reject_reasons = (F.when(step.rule.rejects, step.rule.name) for step in cascade)
    evaluated = docs.withColumn(
        "rejected_by", F.coalesce(*reject_reasons, F.lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def apply_rules(
    docs: DataFrame, rules: Sequence[CascadeStep] | None = None, sample_rows: int = 2000
) -> DataFrame:
    """Plan a cascade of ``rules``, by default ``prose_rules``, and apply it to every row of ``docs``.

    Null or empty text is rejected for having too few words. Long texts are not truncated. Rows are evaluated
    independently, so duplicates get the same result. A metric exactly at its threshold passes. Empty input returns
    an empty DataFrame.
    """
    return apply_cascade(
        docs, plan_cascade(docs, prose_rules() if rules is None else rules, sample_rows)
    )


def _count_ascii(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII characters. Byte replacement is much faster than a regular expression."""
    stripped = text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


def _word_windows(word_array: Column) -> Column:
    start_words = F.slice(
        word_array, 1, F.greatest(F.size(word_array) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, i: F.concat_ws(
            " ", *(word_array[i + j] for j in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicates adjacent. Each repeated window contributes its words up to the start of the next one,
    so overlaps are counted once.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(sorted_windows, i - 1)["text"],
                F.get(sorted_windows, i + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        bind(bind(sorted_windows, find_repeated_starts), count_covered_words)
    )
