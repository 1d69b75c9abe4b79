"""Column expressions for word splitting and document join keys."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readflow.kernels.batches import split_batch

WORD = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["key", "variant"]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key(*content_columns: str) -> list[Column]:
    """Build the ``KEY_COLUMNS`` used to join results back to their documents.

    The keys are never null. Rows with a null or duplicate doc_id are distinguished if their ``content_columns`` differ.
    """
    values = [F.coalesce(name, F.lit("\0")) for name in content_columns]
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(*values))
    return [key.alias("key"), F.hash(*values).alias("variant")]


def wrap_rows_with_key(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Return ``KEY_COLUMNS`` plus the input columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(*content_columns), F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Rows are deduplicated map-side first, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.select("*", row_number.alias("place_in_key"))
        .where("place_in_key = 1")
        .drop("place_in_key")
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    A default-sized batch holds tens of megabytes of documents, and each task keeps several copies off-heap, where
    they cannot spill. The setting is not restored, because evaluation is lazy. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, a few megabytes of text at a time.

    All other columns stay in the JVM.
    """

    def apply(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*batch.columns)
                for batch in split_batch(pa.RecordBatch.from_struct_array(rows))
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters on its result and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(F.struct(*columns))
