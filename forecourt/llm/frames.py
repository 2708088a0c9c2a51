"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.texts import BATCH_BYTES, TextBatch
from forecourt.scratch import MaterializedTable, store
from forecourt.session import defaults

# Takes a batch of texts and the corresponding rows of any extra columns; returns output columns by name.
TextFunction = Callable[..., Mapping[str, pa.Array | np.ndarray | list]]

ROW_KEY = ["key_high", "key_low"]

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SALTED_PARTITIONS_PER_TASK = 4
_REUSED_BYTES = 24 << 20


def checkpoint(
    df: DataFrame, path: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Write ``df`` to shared storage and clean up the shuffle files that are no longer needed."""
    with defaults(df.sparkSession, _CHECKPOINT_CONF):
        return store(df, path, **metrics)


def coalesce_by_row_count(table: MaterializedTable) -> DataFrame:
    """Coalesce ``table`` to the partitions its row count needs. Intended for aggregates that are read repeatedly."""
    return table.frame.coalesce(
        table.rows // MAX_ROWS_PER_TASK.of(table.frame.sparkSession) + 1
    )


def row_key(*columns: str) -> list[Column]:
    """Hash the columns into a 96-bit surrogate key, since ``doc_id`` may be null or duplicated."""
    values = [*columns, *map(isnull, columns)]
    return [xxhash64(*values).alias(ROW_KEY[0]), F.hash(*values).alias(ROW_KEY[1])]


def pack_row(documents: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack all columns not in ``exclude`` into the struct ``row`` to avoid name collisions with temporary columns."""
    columns = documents.drop(*exclude).columns
    return struct(*("`" + name.replace("`", "``") + "`" for name in columns)).alias(
        "row"
    )


def get_field_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def derive_columns(
    function: TextFunction,
    schema: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Compute the columns of ``schema`` by running ``function`` as an Arrow UDF, with one output row per text."""
    row_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(row_type)

    def derive(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _apply_in_batches(function, arrow_schema, columns)
            ]
        )

    # Wrap the UDF in a generator so that it runs once even if a downstream filter references its result.
    return inline(array(arrow_udf(derive, row_type)(text, *extra_columns)))


def with_derived_columns(
    documents: DataFrame, function: TextFunction, schema: str
) -> DataFrame:
    """Add the columns that ``function`` derives from ``text``."""
    rows = documents.select(pack_row(documents, get_field_names(schema)))
    return rows.select("row.*", derive_columns(function, schema, "row.text"))


def with_derived_from_findings(
    documents: DataFrame, findings: DataFrame, function: TextFunction, schema: str
) -> DataFrame:
    """Like ``with_derived_columns``, but also pass ``function`` the ``findings`` joined by row key (null if unmatched)."""
    rows = documents.select(
        pack_row(documents, get_field_names(schema)), *row_key("doc_id", "text")
    )
    joined = rows.join(findings.hint("merge"), ROW_KEY, "left")
    return joined.select(
        "row.*",
        derive_columns(function, schema, "row.text", *findings.drop(*ROW_KEY).columns),
    )


def map_texts(
    df: DataFrame, function: TextFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Flat-map ``function`` over batches of ``df``, passing the first column as texts, followed by the other columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_batches(
                function, arrow_schema, batch.columns, batch_bytes
            )

    return df.mapInArrow(map_batches, schema)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, which has one row per ``key`` and that key's number of facts in ``count``.

    Hot keys, those with more than a quarter of one task's share of rows, are salted by ``salt_source``. Only these
    keys are broadcast, and there are fewer than four of them per task.
    """
    lookup_table = checkpoint(lookup, total=F.sum("count"), largest=F.max("count"))
    num_partitions = _SALTED_PARTITIONS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = (lookup_table.figures["total"] or 0) // num_partitions + 1
    if (lookup_table.figures["largest"] or 0) <= skew_threshold:
        return facts.join(lookup_table.frame.drop("count").hint("merge"), key)
    num_salts = ceil(col("count") / skew_threshold)
    hot_keys = lookup_table.frame.where(num_salts > 1).select(
        key, num_salts.alias("salt")
    )
    salted_facts = facts.join(broadcast(hot_keys), key, "left").withColumn(
        "salt", zeroifnull(pmod(salt_source, "salt"))
    )
    salted_lookup = lookup_table.frame.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("count")
    return salted_facts.join(salted_lookup.hint("merge"), [key, "salt"]).drop("salt")


def replicate_rows(
    documents: DataFrame, copy_counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate documents by row key, then emit ``copies`` rows for each key in ``copy_counts``."""
    rows = documents.select(pack_row(documents), *row_key(*key_columns))
    key_window = Window.partitionBy(*ROW_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = rows.withColumn("place", row_number().over(key_window)).where(
        "place = 1"
    )
    joined = deduplicated.join(copy_counts.where("copies > 0").hint("merge"), ROW_KEY)
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _apply_in_batches(
    function: TextFunction,
    schema: pa.Schema,
    columns: Sequence[pa.Array],
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    # Once a block this large has been freed, glibc retains freed memory for reuse. Otherwise every batch would get
    # its working arrays from the kernel page by page, which takes about a third of the runtime.
    np.empty(_REUSED_BYTES, np.uint8)
    for rows, texts in TextBatch.of(columns[0]).in_lots(batch_bytes):
        result = function(texts, *(column[rows] for column in columns[1:]))
        yield pa.record_batch(
            [_to_arrow_array(result[field.name], field.type) for field in schema],
            schema,
        )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
