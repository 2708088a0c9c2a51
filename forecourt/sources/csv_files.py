"""Read RFC 4180 CSV files with multiline records and headers that may differ between files.

Parsing uses Spark's CSV reader, with two workarounds. Spark takes the column names for all files from
a single file, so fields are read by position and mapped to each file's own header. Spark also reads
each multiline file in a single task, so oversized files are first split at record boundaries.

With every read strategy, a record ends at an unquoted line feed, and a carriage return directly before
it is part of the line ending. Any other carriage return is data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    nullif,
    size,
    when,
)

from forecourt.files import list_files
from forecourt.functions.csv_lines import count_fields, ends_in_quotes
from forecourt.functions.text import trim
from forecourt.limits import MAX_ROWS_PER_TASK, WHOLE_FILE_BYTES
from forecourt.operators.joins import lookup_join
from forecourt.scratch import MaterializedTable, new_scratch_path, materialize, store
from forecourt.sources.headers import read_headers, warn_of_headers
from forecourt.sources.line_tables import file_id_of, write_pieces
from forecourt.sources.text_files import read_lines

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A long description with missing quotes can exceed Spark's default maxColumns, which would fail the whole job.
_MAX_FIELDS = 250_000

# Up to these sizes, reading a file in one task is faster than checking it for multiline records or splitting it.
_MULTILINE_SCAN_THRESHOLD_BYTES = 8 << 20
_SPLIT_THRESHOLD_BYTES = 128 << 20


class CsvFiles:
    """Reader for the CSV files under a path.

    Pass ``multiline=False`` if no record spans lines, to skip multiline detection on large files.
    """

    def __init__(self, spark: SparkSession, path: str, multiline: bool = True):
        self._spark = spark
        self._path = path
        self._multiline = multiline

    def headers(self) -> DataFrame:
        """Return one row per non-empty file with its ``source`` path and ``header`` array of column names."""
        return self._files.frame.select("source", "header")

    def by_position(self, num_fields: int) -> DataFrame:
        """Read non-blank records, including headers, as ``source``, ``fields``, ``field_count`` and ``text``.

        ``fields`` holds the first ``num_fields`` fields, padded with empty strings. ``text`` holds all fields
        separated by commas and may not preserve their quotes.
        """
        max_bytes, total_bytes = (
            list_files(self._spark, self._path)
            .agg(F.max("length"), F.sum("length"))
            .first()
        )
        df = self._read(
            num_fields, max_bytes or 0, total_bytes or 0, skip_header=False
        ).where(~_is_blank(num_fields))
        text = coalesce(ltrim("record", lit("\n")), concat_ws(",", "fields", "surplus"))
        return df.select(
            "source",
            "fields",
            _field_count(num_fields).alias("field_count"),
            text.alias("text"),
        )

    def records(self) -> DataFrame:
        """Read data records as ``source``, ``header`` and ``fields``, skipping blank records and repeated headers."""
        metrics = self._files.figures
        num_fields = metrics["widest"] or 1
        df = self._read(
            num_fields, metrics["largest"] or 0, metrics["total"] or 0, skip_header=True
        )
        if metrics["lowest_header"] == metrics["highest_header"]:
            df = df.withColumn(
                "header", lit(metrics["lowest_header"] or []).cast("array<string>")
            )
        else:
            df = lookup_join(df, self._files, ["source"])
        is_repeated_header = expr(
            "fields[0] = get(header, 0) AND slice(fields, 1, size(header)) = header"
        )
        return df.where(~_is_blank(num_fields) & ~is_repeated_header).select(
            "source", "header", "fields"
        )

    def by_name(self, columns: Sequence[str]) -> DataFrame:
        """Read ``source`` and the given columns as strings. Empty and missing fields are null.

        Warn about requested columns that are missing from any file's header.
        """
        metrics = self._files.figures
        if metrics["lowest_header"] != metrics["highest_header"] or set(columns) - set(
            metrics["lowest_header"] or []
        ):
            warn_of_headers(self.headers(), columns)
        return self.records().select(
            "source", *(_field_by_name(name).alias(name) for name in columns)
        )

    @cached_property
    def _files(self) -> MaterializedTable:
        return store(
            read_headers(self._spark, self._path).withColumn(
                "file_id", monotonically_increasing_id()
            ),
            largest=F.max("file_size"),
            total=F.sum("file_size"),
            widest=F.max(size("header")),
            lowest_header=F.min("header"),
            highest_header=F.max("header"),
        )

    def _read(
        self, num_fields: int, max_bytes: int, total_bytes: int, skip_header: bool
    ) -> DataFrame:
        """Read the files using the cheapest strategy that avoids significant task skew."""

        def size_limit(min_bytes: int) -> int:
            bytes_per_task = total_bytes // self._spark.sparkContext.defaultParallelism
            return min(
                WHOLE_FILE_BYTES.of(self._spark), max(2 * bytes_per_task, min_bytes)
            )

        if not self._multiline or (
            max_bytes > size_limit(_MULTILINE_SCAN_THRESHOLD_BYTES)
            and not self._has_line_breaks()
        ):
            return self._scan(self._path, num_fields, skip_header, multiline=False)
        if max_bytes > size_limit(_SPLIT_THRESHOLD_BYTES):
            return self._scan_with_oversized(
                size_limit(_SPLIT_THRESHOLD_BYTES), num_fields, skip_header
            )
        return self._scan(self._path, num_fields, skip_header)

    def _has_line_breaks(self) -> bool:
        """Return whether any field contains a line feed, stopping at the first match."""
        has_unclosed_quote = ends_in_quotes(col("line"), starts_in_quotes=False)
        return (
            not read_lines(self._spark, self._path).where(has_unclosed_quote).isEmpty()
        )

    def _scan(
        self,
        path: str,
        num_fields: int,
        skip_header: bool,
        multiline: bool = True,
        up_to_bytes: int | None = None,
    ) -> DataFrame:
        names = [f"field_{position}" for position in range(num_fields)]
        df = (
            self._spark.read.schema(
                ", ".join(f"{name} string" for name in [*names, "surplus", "record"])
            )
            .options(
                **DIALECT,
                header=skip_header,
                multiLine=multiline,
                lineSep="\n",
                recursiveFileLookup=True,
            )
            .options(
                columnNameOfCorruptRecord="record",
                columnPruning=False,
                maxColumns=_MAX_FIELDS,
            )
            .csv(path)
        )
        if up_to_bytes is not None:
            df = df.where(col("_metadata.file_size") <= up_to_bytes)

        # Spark keeps the raw text of records that do not match the schema. The surplus column forces a mismatch
        # whenever a record's last field is selected, and the raw text shows whether that field was quoted.
        def strip_line_ending(field: Column, position: int) -> Column:
            is_last = _field_count(num_fields) == position + 1
            is_quoted = col("record").rlike(r'\r"\r?\z')
            has_line_ending = field.endswith("\r") & is_last & ~is_quoted
            return when(has_line_ending, left(field, length(field) - 1)).otherwise(
                coalesce(field, lit(""))
            )

        fields = array(
            *(
                strip_line_ending(col(name), position)
                for position, name in enumerate(names)
            )
        )
        # Wrap the array in a generator so it is evaluated once, however many filters reference it.
        fields_col = explode(array(fields)).alias("fields")
        return df.select(
            col("_metadata.file_path").alias("source"), "record", "surplus", fields_col
        )

    def _scan_with_oversized(
        self, size_limit: int, num_fields: int, skip_header: bool
    ) -> DataFrame:
        lines = read_lines(self._spark, self._path).where(col("file_size") > size_limit)
        oversized = store(
            self._files.frame.where(col("file_size") > size_limit).select(
                "source", "file_id"
            )
        )
        numbered = lookup_join(
            lines.withColumn("line_no", monotonically_increasing_id()),
            oversized,
            ["source"],
        )
        # Line numbers depend on the scan's partitioning and are used twice, so materialize them for consistency.
        blocks = materialize(
            numbered.select("file_id", "split_start", "line_no", "line")
        ).withColumn(
            "block",
            expr(
                f"struct(split_start, line_no div {MAX_ROWS_PER_TASK.of(self._spark)})"
            ),
        )
        headers = self._files.frame.select("file_id", "line").where(lit(skip_header))
        chunk_dir = new_scratch_path(self._spark, "pieces")
        write_pieces(blocks, headers, chunk_dir)
        chunks = (
            self._scan(chunk_dir, num_fields, skip_header)
            .withColumn("file_id", file_id_of("source"))
            .drop("source")
        )
        unsplit_files = self._scan(
            self._path, num_fields, skip_header, up_to_bytes=size_limit
        )
        return unsplit_files.unionByName(
            lookup_join(chunks, oversized, ["file_id"]).drop("file_id")
        )


def read_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header using schema inference, which costs a second pass.

    Intended for exploration: a single malformed value causes a numeric column to be inferred as a string.
    """
    return spark.read.options(**DIALECT, recursiveFileLookup=True).csv(
        path, header=True, multiLine=True, inferSchema=True, enforceSchema=False
    )


def _field_count(num_fields: int) -> Column:
    return when(isnull("record"), num_fields + 1).otherwise(count_fields("record"))


def _is_blank(num_fields: int) -> Column:
    return (trim(get("fields", 0)) == "") & (_field_count(num_fields) == 1)


def _field_by_name(name: str) -> Column:
    position = array_position("header", name).cast("int")
    return nullif(get("fields", position - 1), lit(""))
