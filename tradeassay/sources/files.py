"""Readers and writers for Parquet and RFC 4180 CSV. Reads always use an explicit schema."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from tradeassay.functions.columns import named
from tradeassay.sources import deliveries, storage
from tradeassay.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, to_ddl

# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 1_000_000
# Spark reads both quoted and unquoted empty fields as null unless a distinct nullValue is set.
# This sentinel is random, so no file contains it.
_CSV_NULL = uuid.uuid4().hex
_CRLF = "\r\n"
# Maps alternative CSV headers to canonical column names.
_CSV_HEADER_ALIASES = {"date": "txn_date"}
# Readers for tables that can also be supplied as a directory of raw files.
_RAW_FILE_READERS = {
    "ledger_feed": deliveries.read_feed_files,
    "flow_responses": deliveries.read_answer_files,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, extra_columns: bool = False
) -> DataFrame:
    """Read the input table ``<name>.parquet``, falling back to ``<name>.csv``.

    Columns are matched by name, ignoring order and case. A missing column raises an error unless it
    is in ``OPTIONAL_COLUMNS``. Undeclared columns are appended if ``extra_columns`` is set and
    dropped otherwise. The feed and saved responses may also be a ``<name>`` directory of raw files.
    """
    path = resolve_table_path(spark, data_dir, name)
    declared_cols = TABLE_SCHEMAS[name]
    if path.endswith(name):
        return _RAW_FILE_READERS[name](spark, path)
    source_fields = _get_table_fields(spark, path)
    schema = StructType.fromDDL(to_ddl(declared_cols))
    missing_cols = [column for column in declared_cols if column not in source_fields]
    if missing_required := [
        column for column in missing_cols if column not in OPTIONAL_COLUMNS
    ]:
        raise storage.MissingInputError(
            f"{path} lacks the columns {', '.join(missing_required)}"
        )
    extra_fields = [
        field
        for column, field in source_fields.items()
        if extra_columns and column not in declared_cols
    ]
    if path.endswith(".parquet"):
        return spark.read.schema(StructType([*schema, *extra_fields])).parquet(path)
    csv_fields = [
        schema[column] if column in declared_cols else source_fields[column]
        for column in source_fields
    ]
    df = read_csv(spark, path, StructType(csv_fields))
    padded_df = df.withColumns(
        {column: lit(None).cast(declared_cols[column]) for column in missing_cols}
    )
    return padded_df.select(
        *declared_cols, *(named(field.name) for field in extra_fields)
    )


def get_table_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the columns present in an input table, so jobs can check for optional ones."""
    return list(_get_table_fields(spark, resolve_table_path(spark, data_dir, name)))


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table in the first supported format that exists."""
    candidates = [f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"]
    if name in _RAW_FILE_READERS:
        candidates.append(f"{data_dir}/{name}")
    for path in candidates:
        if storage.exists(spark, path):
            return path
    raise storage.MissingInputError(f"Input not found: {' or '.join(candidates)}")


def read_parquet_dirs(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing output, and read it back."""
    _create_overwrite_writer(frame, partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers, overwriting any existing output.

    Nulls become empty fields, empty strings are quoted, and other strings are preserved exactly.
    Lines end in LF, because with CRLF Spark also rewrites the line breaks inside fields.
    """
    _create_overwrite_writer(frame, partition_by).options(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    ).csv(path)


def write_strict_csv(frame: DataFrame, path: str) -> None:
    """Like ``write_csv`` for strings, numbers and dates, but with RFC 4180 CRLF record endings.

    Records are serialized manually and written as text. The header is prepended to the first record
    of each file.
    """
    spark = frame.sparkSession
    header = ",".join(frame.columns) + _CRLF
    fields = (
        _format_csv_field(named(name), dtype == "string")
        for name, dtype in frame.dtypes
    )
    # The lower 33 bits of the id hold the row number within the partition.
    is_file_start = monotonically_increasing_id() % 2**33 % _CSV_ROWS_PER_FILE == 0
    lines_df = frame.select(
        concat_ws("", when(is_file_start, header), concat_ws(",", *fields))
    )
    _create_overwrite_writer(lines_df, ()).options(
        lineSep=_CRLF, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).text(path)
    part_files = [
        f"{path}/{name}"
        for name in storage.list_names(spark, path)
        if name.endswith(".txt")
    ]
    # Spark's first task writes a file even if it has no rows.
    if not storage.size(spark, part_files[0]):
        storage.write_text(spark, part_files[0], header)
    for part_file in part_files:
        storage.rename(spark, part_file, part_file.removesuffix(".txt") + ".csv")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with headers, failing on any field that does not match the schema.

    When Spark detects CRLF between records, it converts CRLF inside fields to LF. To avoid this
    when the last column is numeric, split records on LF and strip the trailing CR from that column.
    """
    *leading_fields, last_field = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    options = dict(
        header=True, escape='"', multiLine=True, nullValue=_CSV_NULL, mode="FAILFAST"
    )
    reader = spark.read.options(**options)
    path = storage.require_path(spark, path)
    if not isinstance(last_field.dataType, NumericType):
        return reader.schema(schema).csv(path)
    df = reader.schema(StructType(leading_fields).add(last_field.name, "string")).csv(
        path, lineSep="\n"
    )
    trimmed_value = nullif(rtrim(named(last_field.name), lit("\r")), lit(""))
    return df.withColumn(last_field.name, trimmed_value.cast(last_field.dataType))


def _format_csv_field(value: Column, is_string: bool) -> Column:
    if is_string:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        value = when((value == "") | value.rlike('[",\r\n]'), quoted).otherwise(value)
    return coalesce(value.cast("string"), lit(""))


def _create_overwrite_writer(
    frame: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites all existing partitions, regardless of session settings."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def _get_table_fields(spark: SparkSession, path: str) -> dict[str, StructField]:
    """Return a table's fields in stored order, keyed by canonical column name."""
    if path.endswith(".parquet"):
        return {field.name.lower(): field for field in spark.read.parquet(path).schema}
    fields = spark.read.csv(path, header=True).schema
    return {
        _CSV_HEADER_ALIASES.get(field.name.lower(), field.name.lower()): field
        for field in fields
    }
