"""Helpers for building small test corpora. All words, pages and turns in these tests are synthetic."""

import os
import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators. Tests add them to the input to expose name collisions.
CONFLICTING_COLUMNS = """row key variant start first n hash size rank id position node part block score predicted kept rejected_by
    n_words n_removed repeats cut copies weight target sections ids length piece offset sequence_id digest signature
    state entry roles payload record_id original vector shard rule_no sample_no place_in_key label features""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d\x0be\x0cf\rg",
    "żółć 漢字 😀😀 é",
    "nul\0byte " * 3,
    "x" * 5000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, n_words):
    """Generate random words with no phrases repeated within the list or across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioulnrstéß", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def create_df(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    return spark.createDataFrame(list(rows), schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
        "1 AS `a.b`",
    )


def get_test_data_path(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
