"""Corpus operators applied with their production settings to a folder of Parquet tables.

The tables are documents (doc_id, text, source), labels (doc_id, quality), embeddings (vec_id, embedding) and
pages (page_id, url, html). The uppercase constants are equivalent DuckDB SQL queries, used as references in tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.llm import (
    classifier,
    jaccard,
    mixing,
    packing,
    rules,
    search,
    substrings,
    tokens,
    warc,
)
from readflow.llm.kernels.scoring import Classifier
from readflow.llm.text import words
from readflow.queries.dataset import Dataset


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    return classifier.fit_classifier(
        docs, labels.where(~is_held_out()).selectExpr("doc_id", "quality AS label")
    )


def cycling_weights() -> Column:
    """Assign the repeating weights 1, 2, 3 to sources in name order."""
    return F.col("source_no") % 3 + 1


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, in fixed point with 10 fractional bits."""
    fixed_point_expr = f"transform(embedding, x -> if(abs(x) < {2**53}D, floor(1024 * double(x)), NULL)) AS embedding"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", fixed_point_expr
    )
    return search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10
"""


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokens.tokenize_into_pieces(
        read_table(spark, folder, "documents"), tokens.load_encoder()
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the pages as deduplicated WARC files, then read them back and return each page's record."""
    with Dataset(spark, folder).output("archived_pages").publish("warc") as archive_dir:
        warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop(
        "url", "record_id"
    )


ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
            CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads
"""


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it passes the full cascade."""
    metrics = rules.text_measures()
    counts = {
        name: F.col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    with_metrics = read_table(spark, folder, "documents").withColumns(
        {name: metrics[name] for name in counts}
    )
    too_short, repetitive = (rule.rejects for rule in rules.base_rules(counts))
    evaluated = rules.apply_rules(with_metrics, rules.prose_rules(counts))
    return evaluated.select(
        "doc_id", *counts, (too_short | repetitive).alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    kept_sha256 = F.sha2(F.array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER onwards AS ahead FROM places
        WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ), repeats AS (
        SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY ahead) > 1 AS repeated FROM windows
    ), marked AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized mix weighted by ``cycling_weights``."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), cycling_weights())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = classifier.score_documents(
        docs, fit_quality_classifier(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's lead, body and closing line. The counts sum to the document total."""
    docs = read_table(spark, folder, "documents")
    return tokens.count_tokens(
        docs, tokens.load_encoder(), tokens.split_lead_body_closing()
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 0.8 over 5-word shingles."""
    return jaccard.cluster_similar_documents(read_table(spark, folder, "documents"))
