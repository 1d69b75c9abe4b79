"""Helpers for streaming queries that write micro-batches to batch tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from readflow.sources.storage import Output, scratch_scope

_BATCH_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], event_time: str, max_delay: str | None
) -> DataFrame:
    """Drop duplicate rows from a stream.

    Without ``max_delay``, keys stay in state indefinitely and late rows are always accepted. With a delay such as
    "3 days", ``event_time`` is added to the key, and a watermark bounds the state and drops rows that arrive later.
    """
    if max_delay is None:
        return stream.dropDuplicates(list(key))
    return stream.withWatermark(event_time, max_delay).dropDuplicates(
        [*key, event_time]
    )


@contextmanager
def planned_like(owner: SparkSession, batch: DataFrame) -> Iterator[None]:
    """Temporarily apply the shuffle partition and AQE settings of ``owner`` to the micro-batch's session.

    A streaming query runs in its own session, with AQE disabled and the partition count fixed by its state store at
    first start. That count is unrelated to the size of the static tables that a batch is joined to.
    """
    conf = batch.sparkSession.conf

    def apply_settings(settings: dict[str, str | None]) -> None:
        for name, value in settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)

    stream_settings = {name: conf.get(name, None) for name in _BATCH_SETTINGS}
    apply_settings({name: owner.conf.get(name, None) for name in _BATCH_SETTINGS})
    try:
        yield
    finally:
        apply_settings(stream_settings)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: Output,
    mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch, triggering every ``interval`` or, if unset, with ``availableNow``.

    Progress and state are checkpointed under the output directory. A restarted query replays at most the last batch,
    with the same batch number, which batch tables handle idempotently. Temporary tables are deleted after each batch.
    """

    def write_in_scope(batch: DataFrame, batch_no: int) -> None:
        with scratch_scope(batch.sparkSession):
            write_batch(batch, batch_no)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output.folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(write_in_scope).start()
