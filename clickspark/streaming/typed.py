"""Topics as named, typed streams for SQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from clickspark.operators.messages import decode_valid_records
from clickspark.schemas import SchemaCatalog


@contextmanager
def typed_stream(
    name: str,
    messages: DataFrame,
    catalog: SchemaCatalog,
    schema_id: int,
    fields: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Register the readable messages of a topic as a temporary view for the length of a block.

    The view has the columns of that registered schema, or only the dotted `fields`, beside each
    message's position, record time and headers. Dropping the name affects neither the messages nor
    the queries that were started on it.
    """
    reader = catalog[schema_id].only(*fields) if fields else catalog[schema_id]
    records = decode_valid_records(messages, catalog.versions(schema_id), reader)
    records.createTempView(name)
    try:
        yield records
    finally:
        messages.sparkSession.catalog.dropTempView(name)
