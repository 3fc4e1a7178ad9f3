"""Lifecycle management for the queries that make up a streaming job."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickspark.functions.times import to_interval_string
from clickspark.sources.files import Location
from clickspark.sources.topics import Topic

BatchHandler = Callable[[DataFrame, str], bool | None]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    `checkpoint` is the directory the job resumes from. With `drain`, the job processes all available
    data and stops; otherwise it triggers every `interval`, or uses its default trigger if that is None.
    `from_latest` skips existing messages on the first run only.

    By default state never expires, so results are exact however late an event arrives, but state grows
    without bound. `retention` sets a state TTL for jobs that deduplicate or count customers: a duplicate
    that arrives after its key has expired is counted again. No rows are dropped for being late.
    """

    checkpoint: str
    drain: bool = False
    interval: timedelta | None = None
    from_latest: bool = False
    retention: timedelta | None = None

    def child(self, name: str) -> StreamOptions:
        """Return a copy of these options for one part of the job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream from the configured starting position."""
        return topic.stream(self.checkpoint, self.from_latest)


class StreamingJob:
    """A group of streaming queries that are awaited and stopped as a unit."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)
        self._stop_requested = False

    def add(self, other: StreamingJob) -> StreamingJob:
        """Add the queries of `other` to this job and return `other`."""
        self.queries += other.queries
        return other

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running and not self._stop_requested:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def request_stop(self) -> None:
        """Make `wait` stop the job. Unlike `stop`, this is safe to call from a signal handler."""
        self._stop_requested = True

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            if query.isActive:
                query.stop()


@contextmanager
def starting_job() -> Iterator[StreamingJob]:
    """Yield a job to add queries to, stopping those already started if a later one fails to start."""
    job = StreamingJob()
    try:
        yield job
    except BaseException:
        job.stop()
        raise


def start_query(writer: DataStreamWriter, options: StreamOptions) -> StreamingJob:
    """Start a streaming query with the checkpoint and trigger from `options`."""
    if options.drain:
        writer = writer.trigger(availableNow=True)
    elif options.interval:
        writer = writer.trigger(processingTime=to_interval_string(options.interval))
    return StreamingJob(writer.option("checkpointLocation", options.checkpoint).start())


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingJob:
    """Pass each micro-batch to `handler` with a load name that is stable across retries.

    Tables and file-backed topics skip loads they have already committed, which makes the output exactly-once.
    The name includes a per-checkpoint ID, so a run from a new checkpoint is not mistaken for a retry.
    The handler must return False if it skips the batch without evaluating it.
    """
    job_id = Location(stream.sparkSession, options.checkpoint).remember(
        "job-id", lambda: uuid.uuid4().hex
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if handler(batch, f"{job_id}-{batch_id}") is False:
            # Force evaluation: stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()

    return start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch), options
    )
