"""Corpus table schemas and helpers shared by all document operators."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.llm.arrays import build_struct_array
from pagelake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Bytes of text to process at a time. Vectorized code needs about 20x its input size in memory.
SLICE_BYTES = 2**20

FieldArrays = Mapping[str, np.ndarray | pa.Array]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids by their text hash.

    The key sorts by id, nulls last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def row_sort_keys(documents: DataFrame) -> list[Column]:
    """Return sort keys in :func:`document_key` order, with a hash of other columns as tiebreaker.

    The other columns can be of any type. Select these keys after any renamed columns: each rename
    that follows them doubles the number of constraints that Spark's optimizer infers.
    """
    other_cols = (column_named(name) for name in documents.drop("text").columns)
    doc_id = F.col("doc_id")
    other_cols_json = F.to_json(F.struct(*other_cols))
    return [doc_id.isNull(), doc_id, F.xxhash64("text"), F.xxhash64(other_cols_json)]


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into contiguous row slices, each at most ``slice_bytes`` plus one text.

    List arrays are also supported, with sizes measured in elements instead of bytes.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    batch_fn: Callable[..., FieldArrays], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that returns a struct with the given schema.

    ``batch_fn`` takes one Arrow array per input column, text first, and returns the field arrays.
    """
    return_type = StructType.fromDDL(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slices(columns[0], slice_bytes):
            fields = batch_fn(*(column[row_slice] for column in columns))
            chunks.append(
                build_struct_array(**{name: fields[name] for name in return_type.names})
            )
        return pa.concat_arrays(chunks)

    return F.arrow_udf(process_batch, return_type)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once even if a filter uses them."""
    fields = F.inline(F.array(struct))
    other_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(column_named, other_cols), fields)


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per :func:`document_key`."""
    join_key = f"key_{uuid4().hex}"
    results = results.withColumnRenamed("key", join_key)
    keyed_df = documents.drop(*results.columns).withColumn(join_key, document_key())
    return keyed_df.join(results, join_key, "left").drop(join_key)


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to filter rows or edit text, keeping the columns of ``documents``.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed so that the transform cannot
    overwrite them. If present, ``n_chars`` is recomputed from the resulting text.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"carried_{position}"
        for position, name in enumerate(documents.columns)
    ]
    result = (
        transform(documents.toDF(*temp_names))
        .select(temp_names)
        .toDF(*documents.columns)
    )
    if "n_chars" not in documents.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(result.schema["n_chars"].dataType)
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a join back to rows that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the
    join. Returning the key as an aggregate hides the result's existing partitioning from the
    planner, which forces that shuffle.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_group")


def remove_spans(values: Column, spans: Column, data_type: str) -> Column:
    """Remove spans from a ``string`` or ``binary`` column. Spans must be sorted by ``start``.

    ``end`` is exclusive and spans may overlap. Only values that have spans are sent to Python.
    """

    def remove_from_value(value: str | bytes, row_spans: list[dict]) -> str | bytes:
        segments, position = [], 0
        for span in row_spans:
            segments.append(value[position : span["start"]])
            position = max(position, span["end"])
        return value[:0].join([*segments, value[position:]])

    @F.arrow_udf(data_type)
    def remove_spans_udf(batch: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(batch.to_pylist(), batch_spans.to_pylist())
        return pa.array(
            [
                value and remove_from_value(value, row_spans)
                for value, row_spans in rows
            ],
            batch.type,
        )

    return F.coalesce(
        remove_spans_udf(F.when(F.size(spans) > 0, values), spans), values
    )
