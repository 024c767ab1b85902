"""Uploaded CSV files stored one per row: ``file_id``, ``folder`` and contents in ``csv_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.operators.ordering import is_first_in_partition


def write_uploads_as_csv(uploads: DataFrame, folder: str, path: str) -> str:
    """Write one folder's uploads as CSV files under a new path, and return that path.

    Uploads are small and share their folder's header, so each task compacts its uploads into one
    file with one header line. The file count then scales with data size rather than upload count.
    """
    text = F.col("csv_text")
    # Spark's CSV reader skips whitespace-only lines. Quote them to preserve them as data rows.
    quoted_text = F.regexp_replace(text, r"(?dm)^([ \t]++)(?=\r?$)", '"$1"')
    may_have_blank_lines = text.contains("\n ") | text.contains("\n\t")
    folder_uploads = uploads.where(F.col("folder") == folder).withColumn(
        "csv_text", F.when(may_have_blank_lines, quoted_text).otherwise(text)
    )
    body = F.substr(text, F.length(F.substring_index(text, "\n", 1)) + 2)
    output_df = folder_uploads.select(
        F.when(is_first_in_partition(), text).otherwise(body)
    )
    output_df.write.option("maxRecordsPerFile", 0).text(path)
    return path


def find_malformed_lines(uploads: DataFrame) -> DataFrame:
    """Return the data lines with more or fewer fields than their file's header.

    ``line_no`` starts at 1 for the header and includes empty lines, as in a text editor.
    """
    header = F.substring_index("csv_text", "\n", 1)
    files = uploads.withColumn("n_expected", _count_fields(header))
    lines = files.select(
        "file_id",
        "folder",
        "n_expected",
        F.posexplode(F.split("csv_text", "\n")).alias("position", "line"),
    )
    line = F.col("line")
    n_fields = _count_fields(line)
    return lines.where(~line.isin("", "\r") & (n_fields != F.col("n_expected"))).select(
        "file_id",
        (F.col("position") + 1).alias("line_no"),
        "folder",
        n_fields.alias("n_fields"),
        "n_expected",
        F.regexp_replace(line, r"\r\z", "").alias("raw_line"),
    )


def _count_fields(line: Column) -> Column:
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*+"', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )
