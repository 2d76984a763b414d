"""CSV export and strict import: one invalid record rejects its entire file.

Files are read as lines, so even a single large file is split across tasks. Multiline records are
reassembled only in files where a quoted field contains a line break. There is no record length
limit; a record too large for Spark fails the job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    get,
    is_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from chronomart.functions import csv_dialect
from chronomart.functions.ordering import all_not_null
from chronomart.operators.joins import join_null_safe
from chronomart.operators.split_window import SplitWindow
from chronomart.session import default_task_count
from chronomart.sources.scratch import materialize, materialize_with_metrics, observe

# Sort key for the records within a file.
POSITION = "file_position"
RECORD_COLUMNS = ("file_name", POSITION, "record_text")

# Gzip files are not splittable (one task reads each), so exports cap the records per file.
RECORDS_PER_COMPRESSED_FILE = 100_000


@dataclass(frozen=True)
class CsvImportResult:
    """The result of parsing and validating a set of CSV files.

    ``accepted`` contains the typed rows of valid files, with their ``file_name`` and ``POSITION``.
    ``rejected`` has one row per invalid file: its ``file_name`` and the ``record_no``, ``problem``
    and ``record_text`` of its first invalid record. ``failed_files`` has only those file names.
    """

    accepted: DataFrame
    rejected: DataFrame
    failed_files: DataFrame
    bad_records: int


def csv_export(df: DataFrame, path: str, compressed: bool = False) -> int:
    """Write a table to a new folder of headerless UTF-8 files and return the record count.

    If ``compressed`` is set, the files are gzipped; ``csv_import`` reads them transparently.
    """
    records, observation = observe(df.select(csv_dialect.format_record(df.schema)))
    writer = records.write
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE
        )
    writer.text(path, lineSep="\n")
    return observation.get["rows"]


def csv_import(
    spark: SparkSession, path: str, schema: StructType | str
) -> CsvImportResult:
    """Read a CSV file or folder, mapping fields to the columns of ``schema`` by position."""
    return parse_records(read_records(spark, path), schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of a file or folder into ``RECORD_COLUMNS``.

    A record ends at an LF or CRLF outside quotes. Line breaks inside quotes are preserved.
    """
    block_start = col("_metadata.file_block_start").alias("block_start")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        struct(block_start, monotonically_increasing_id().alias("line")).alias(
            POSITION
        ),
        col("value").alias("record_text"),
    )
    # Spark starts a task per few dozen files, however small, and each would write an output file.
    lines = lines.coalesce(default_task_count(spark))
    records, text = lines, col("record_text")
    multiline_files, metrics = materialize_with_metrics(
        lines.filter(csv_dialect.count_quotes(text) % 2 == 1)
        .select("file_name")
        .distinct()
    )
    if metrics["rows"]:
        lines = materialize(lines)
        lines_to_merge = materialize(
            lines.join(multiline_files, "file_name", "left_semi")
        )
        records = lines.join(multiline_files, "file_name", "left_anti").unionByName(
            _merge_multiline_records(lines_to_merge)
        )
    without_cr = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    stripped_text = when(text.endswith("\r"), without_cr).otherwise(text)
    return records.withColumn("record_text", stripped_text)


def parse_records(records: DataFrame, schema: StructType | str) -> CsvImportResult:
    """Parse a DataFrame of ``RECORD_COLUMNS`` into the columns of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if set(schema.names) & set(RECORD_COLUMNS):
        raise ValueError(f"fields cannot be named like any of {RECORD_COLUMNS}")
    parsed, metrics = materialize_with_metrics(
        _cast_and_validate(records, schema), bad_records=count("_fault")
    )
    invalid_records = parsed.filter(all_not_null("_fault"))
    first_errors = invalid_records.groupBy("file_name").agg(
        F.min("_fault").alias("_first")
    )
    first_errors = (
        materialize(first_errors) if metrics["bad_records"] else first_errors.limit(0)
    )
    rejected = (
        parsed.join(first_errors, "file_name")
        .groupBy("file_name", "_first")
        .agg(count_if(col(POSITION) <= col("_first")[POSITION]).alias("record_no"))
        .select("file_name", "record_no", "_first.problem", "_first.record_text")
    )
    accepted = parsed.join(first_errors, "file_name", "left_anti").drop("_fault")
    return CsvImportResult(
        accepted, rejected, first_errors.select("file_name"), metrics["bad_records"]
    )


def _cast_and_validate(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast each record's fields to ``schema`` and put its first validation error in ``_fault``."""
    record = col("record_text")
    fields = col("_fields")
    error_reason = (
        when(~is_valid_utf8(record), "encoding")
        .when(fields.isNull(), "quoting")
        .when(size(fields) != len(schema), "field count")
    )
    text_values, typed_values = {}, {}
    for index, field in enumerate(schema):
        text_col = f"_text_{index}"
        text_values[text_col] = csv_dialect.unquote(get(fields, index))
        typed_values[field.name] = csv_dialect.parse_value(
            col(text_col), field.dataType
        )
        error_reason = error_reason.when(
            all_not_null(text_col) & ~all_not_null(field.name), f"bad {field.name}"
        )

    error_details = struct(POSITION, col("_problem").alias("problem"), record)
    return (
        records.withColumn("_fields", csv_dialect.split_record(record))
        .withColumns(text_values)
        .withColumns(typed_values)
        .withColumn("_problem", error_reason)
        .select(
            "file_name",
            POSITION,
            *typed_values,
            when(all_not_null("_problem"), error_details).alias("_fault"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    quote_count = csv_dialect.count_quotes(col("record_text"))
    window = SplitWindow.fit(lines, ["file_name"], [POSITION])
    with_quote_counts = window.with_running(lines, sums={"_quotes": quote_count})
    is_record_start = (col("_quotes") - quote_count) % 2 == 0
    with_record_ids = window.with_running(
        with_quote_counts, maxima={"_record": when(is_record_start, col(POSITION))}
    )

    # Keep only the first line of an unterminated record; its unclosed quote rejects the file.
    record_keys = ["file_name", "_record"]
    quote_balance = with_record_ids.groupBy(*record_keys).agg(
        (F.sum(quote_count) % 2 == 0).alias("_closes")
    )
    retained_lines = join_null_safe(with_record_ids, quote_balance, record_keys).filter(
        col("_closes") | is_record_start
    )
    sorted_lines = sort_array(collect_list(struct(POSITION, "record_text")))[
        "record_text"
    ]
    return (
        retained_lines.groupBy(*record_keys)
        .agg(array_join(sorted_lines, "\n").alias("record_text"))
        .withColumnRenamed("_record", POSITION)
    )
