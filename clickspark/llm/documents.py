"""Document table conventions shared by all operators, and helpers for attaching results to input rows.

A document consists of an integer id and a text. Null text is treated as empty. Where order matters, documents
sort by ascending id with nulls last, and ties are broken by a hash of the text. Rows with the same id and text
are treated as one document and get the same result. A result column replaces an input column of the same
name; no other input column is ever read or modified, regardless of its name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.session import configure

# Key columns that identify a document in intermediate tables. They also define the document sort order.
DOC_KEY = ["doc", "stamp"]

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class DocumentFields:
    """The names of a table's id and text columns."""

    id: str = "doc_id"
    text: str = "text"

    def content(self) -> Column:
        return F.coalesce(F.col(self.text).cast("string"), F.lit(""))

    def utf8(self) -> Column:
        return self.content().cast("binary")

    def key(self) -> list[Column]:
        """Return the `DOC_KEY` columns, which are never null."""
        doc_id = F.coalesce(F.col(self.id).cast("long"), F.lit(_MAX_ID))
        return [doc_id.alias("doc"), F.xxhash64(self.content()).alias("stamp")]


DEFAULT_FIELDS = DocumentFields()


def with_struct_fields(
    docs: DataFrame, struct_column: Column, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    configure(docs.sparkSession)
    temp_name = _unused_column_name(docs)
    with_struct = docs.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {(aliases or {}).get(field, field): F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_doc_results(
    docs: DataFrame, results: DataFrame, fields: DocumentFields, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results`, which must be unique on `DOC_KEY`, as a struct column. Return the DataFrame and the column name."""
    struct_name = _unused_column_name(docs)
    doc_id, text_hash = fields.key()
    join_condition = (F.col(struct_name)["doc"] == doc_id) & (
        F.col(struct_name)["stamp"] == text_hash
    )
    return (
        docs.join(
            results.select(F.struct(*results.columns).alias(struct_name)),
            join_condition,
            how,
        ),
        struct_name,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = "findings"
    while name in existing_names:
        name += "_"
    return name
