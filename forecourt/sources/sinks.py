"""Write reports and read them back as downstream consumers will see them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StructType

from forecourt.sources.csv_files import DIALECT

FORMATS = ("json", "csv", "parquet")

_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "csv": {**DIALECT, "header": "true"},
    "parquet": {},
}
_READ_OPTIONS = {
    "json": {"lineSep": "\n"},
    # The writer leaves nulls blank and quotes empty strings. The reader distinguishes them only if
    # nullValue is a sentinel that never occurs in the data.
    "csv": {**DIALECT, "header": "true", "multiLine": "true", "nullValue": "\0null\0"},
    "parquet": {},
}


def require_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write ``df``, overwriting existing output by default, and return a scan of the written files."""
    require_format(file_format)
    df.write.mode(mode).format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
        path
    )
    return read_output(df.sparkSession, path, file_format, df.schema)


def read_output(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_table`` using an explicit schema."""
    return (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )


def write_lines(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column as text without a header; fails if ``path`` exists.

    With ``order_by``, the lines are globally sorted when the part files are read in filename order.
    """
    output_df = df.orderBy(*order_by) if order_by else df
    output_df.select("line").write.mode("errorifexists").text(path)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize array and struct columns to JSON strings so they can be written to CSV."""
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, StructType))
    ]
    return df.withColumns({name: to_json(name) for name in nested_cols})
