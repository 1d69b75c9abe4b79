"""Test text metrics against a Python reference, and the ordering and short-circuiting of the rule cascade."""

import random
from collections import Counter
from unicodedata import category

from pyspark.sql import functions as F

from readflow.llm.rules import (
    CascadeStep,
    Step,
    apply_cascade,
    apply_rules,
    plan_cascade,
    prose_rules,
    text_measures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    chars = "".join(words)
    yield from (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        len(lines),
    )
    yield from (
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )
    yield from (
        sum(category(char)[0] not in "LM" for char in chars),
        sum(char.isupper() for char in chars),
    )


def test_text_measures_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "B ",
        "a\n",
        "\n",
        " \n",
        "a\r\n",
        "<É>",
        "😀#",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 5,
        "la " * 6,
        text("long", 30_000) + " " + text("long", 700),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    metrics_df = create_df(spark, enumerate(texts)).select(
        "doc_id", *text_measures().values()
    )
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, *brute_force(doc_text)) for doc_id, doc_text in enumerate(texts)],
    )


def test_rules_reject_violations_and_keep_prose(spark):
    texts_by_rule = {
        None: [
            text(0, 10),
            text(1, 30_000),
            f"{text(2, 90)} {text(2, 10)}",
            f"A <b>bold</b> sum: $5. {text(3, 40)}",
        ],
        "too_few_words": [None, "", text(4, 9), text(4, 9)],
        "repeated_phrases": [text(2, 89) + " " + text(2, 10)],
        "symbols": [" | ".join(generate_words(5, 30))],
        "repeated_lines": [
            "".join(
                f"Home\nShop\n{text(seed, 40)}\nMenu\nHelp\n" for seed in range(6, 12)
            )
        ],
        "stuttering": [
            " ".join(f"{word} {word} {word}" for word in generate_words(14, 10))
        ],
        "word_length": [" ".join(word * 6 for word in generate_words(12, 30))],
        "few_letters": [" ".join(str(number) for number in range(1000, 1030))],
        "shouting": [text(13, 30).upper()],
    }
    docs = [
        (None, doc_text, rule_name)
        for rule_name, texts in texts_by_rule.items()
        for doc_text in texts
    ]
    result = apply_rules(
        with_conflicting_columns(
            create_df(spark, docs, "doc_id int, text string, kind string")
        )
    )
    expected = [(rule_name, rule_name, rule_name is None) for *_, rule_name in docs]
    assert_same_rows(result.select("kind", "rejected_by", "kept").collect(), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_cascade_orders_rules_by_marginal_rejections_per_cost(spark):
    slow_predicate = F.length(F.sha2(F.repeat(F.col("text"), 20_000), 512)) > 0
    rules = [
        CascadeStep("never", F.col("doc_id") < 0),
        CascadeStep("slow and frequent", slow_predicate & (F.col("doc_id") % 10 != 0)),
        CascadeStep("cheap", F.col("doc_id") % 4 != 0),
    ]
    cascade = plan_cascade(
        create_df(spark, ((doc_id, text(doc_id, 10)) for doc_id in range(200))), rules
    )
    expected = [("cheap", 0.75), ("slow and frequent", 0.8), ("never", 0)]
    assert [(step.rule.name, step.rejected_share) for step in cascade] == expected


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_predicate = F.when(
        F.col("doc_id") == 1, F.raise_error("evaluated")
    ).otherwise(F.lit(None).cast("boolean"))
    cascade = [
        Step(rule, 0, 0)
        for rule in (
            CascadeStep("first", F.col("doc_id") == 1),
            CascadeStep("trap", raising_predicate),
        )
    ]
    result = apply_cascade(create_df(spark, [(1, "a"), (2, "b")]), cascade)
    assert sorted(result.drop("text").collect()) == [
        (1, "first", False),
        (2, None, True),
    ]


def test_empty_input(spark):
    rules = prose_rules()
    assert [step.rule for step in plan_cascade(create_df(spark, []), rules)] == rules
    assert apply_rules(create_df(spark, [])).collect() == []
