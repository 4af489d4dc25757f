"""Readers and writers for raw tables, cleaned layers and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.sources.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    schema is declared rather than inferred.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


#: Quotes inside a text are doubled, and blanks around it belong to it.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: An unquoted empty field is NULL, a quoted one an empty text.  Spark tells them apart
#: when reading only if NULL has a name of its own; no text can be this one.
CSV_NULL = "\0null\0"
#: Rows of a written CSV file at most: a file is read by one task.
ROWS_A_CSV_FILE = 250_000


def read_csv_dataset(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True
) -> DataFrame:
    """Read a CSV file or folder with a header line.

    Texts may hold commas, doubled quotes, line breaks and outer blanks.  A
    record that spans lines can't be found from the middle of a file, so each
    file is read by one task: split large exports into several files.

    With a schema the columns are typed as declared.  Without one Spark infers
    the types, which takes a second pass over the file, or leaves all columns
    as text if ``infer`` is false.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=CSV_NULL, emptyValue="", mode="PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Returning the re-read table cuts the lineage: later steps scan the
    written files instead of recomputing the plan, and a lost executor only
    costs the re-read of a file split.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV with a header line, replacing an earlier export.

    Long reports are split into files of ``ROWS_A_CSV_FILE`` rows.
    Returns the rows read back from the files with the report's own schema:
    exactly those written, whatever their texts hold.
    """
    df.write.mode("overwrite").options(
        **CSV_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_A_CSV_FILE
    ).csv(path)
    return read_csv_dataset(df.sparkSession, path, df.schema)
