"""Helpers for building column expressions over documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, transform

MAX_ID = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def wrap_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``extra_cols`` to avoid column name collisions."""
    return docs.select(struct("*").alias("document"), *extra_cols)


def unwrap_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct created by ``wrap_documents``, adding or replacing the given columns by name."""
    field_names = rows.schema["document"].dataType.names
    doc_cols = [
        columns.pop(name.lower(), col("document")[name]).alias(name)
        for name in field_names
    ]
    return rows.select(
        *doc_cols, *[column.alias(name) for name, column in columns.items()]
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, without recomputing it in downstream filters."""
    wrapped = wrap_documents(docs, explode(array(struct_col)).alias("record"))
    return unwrap_documents(
        wrapped,
        **{
            name: col("record")[name]
            for name in wrapped.schema["record"].dataType.names
        }
    )


def id_nulls_last(doc_id: Column | str = "doc_id") -> Column:
    """Return the id as a non-null sort key that orders null ids last."""
    return coalesce(doc_id, lit(MAX_ID))
