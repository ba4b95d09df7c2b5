"""Writers. Each writes a folder of part files in parallel; nothing passes through the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Timestamp text written to and read from CSV.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# NULL is written as this unquoted marker, so that it stays distinct from the empty string,
# which is written as a quoted "" (the CSV reader cannot tell an unquoted empty field from "").
CSV_NULL_MARKER = "\\N"
# Text that looks like the marker, with any number of backslashes, is written with one more.
_MARKER_TEXT = r"\A\\+N\z"


def _map_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to the values of text columns that look like the NULL marker."""
    return df.select(*[F.when(F.col(f"`{c}`").rlike(_MARKER_TEXT), change(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")).alias(c)
                       if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes])


def sink_report_text(df: DataFrame, path: str, line_col: str = "line", order: Sequence[str] | None = None,
                     mode: str = "errorifexists") -> None:
    """Write one report line per row as text files.

    With ``order`` the part files are written in that global order (a range-partitioned sort).
    An existing folder is an error unless ``mode="overwrite"``.
    """
    out = df.select(F.col(line_col).alias("value"))
    if order:
        out = df.orderBy(*order).select(F.col(line_col).alias("value"))
    out.write.mode(mode).text(path)


def sink_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write headerless separated part files; an existing folder is an error unless ``mode="overwrite"``.

    NULL and the empty string are both written as an empty field, as plain separated text has
    no way to tell them apart; fields holding the separator or a quote are quoted.
    """
    (df.write.mode(mode)
     .options(sep=sep, header=False, emptyValue="", nullValue="", timestampFormat=CSV_TIMESTAMP_FORMAT,
              timestampNTZFormat=CSV_TIMESTAMP_FORMAT)
     .csv(path))


def sink_csv_header(df: DataFrame, path: str, limit: int | None = None, mode: str = "errorifexists") -> None:
    """Write quoted CSV with a header; ``limit`` caps the rows written (for previews).

    An existing folder is an error unless ``mode="overwrite"``.

    Fields keep their outer spaces, quotes and line breaks, and NULL (written as the marker
    ``\\N``) stays distinct from the empty string, so the files read back to the same rows
    with the table's schema via :func:`read_csv_header`.
    """
    out = df.limit(limit) if limit is not None else df
    (_map_text(out, lambda text: F.concat(F.lit("\\"), text)).write.mode(mode)
     .options(header=True, quote='"', escape='"', quoteAll=False, emptyValue='""', nullValue=CSV_NULL_MARKER,
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              timestampFormat=CSV_TIMESTAMP_FORMAT, timestampNTZFormat=CSV_TIMESTAMP_FORMAT,
              dateFormat="yyyy-MM-dd")
     .csv(path))


def read_csv_header(spark, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`sink_csv_header` back with the table's schema."""
    back = (spark.read.schema(schema)
            .options(header=True, quote='"', escape='"', multiLine=True, emptyValue="", nullValue=CSV_NULL_MARKER,
                     mode="FAILFAST",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     timestampFormat=CSV_TIMESTAMP_FORMAT, timestampNTZFormat=CSV_TIMESTAMP_FORMAT,
                     dateFormat="yyyy-MM-dd")
            .csv(path))
    return _map_text(back, lambda text: F.substring(text, F.lit(2), F.length(text)))
