"""Scans of delimited text files.

Every scan reads lines with ``spark.read.text`` (or the CSV reader) so that the files are
split across tasks, and turns bad fields into NULL instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import strip_ws


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("value").alias("line"), F.input_file_name().alias("source"))


def _typed_fields(fields, schema: StructType, trim: bool, empty_is_null: bool = False):
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        if trim:
            raw = strip_ws(raw)
        if empty_is_null:
            raw = F.nullif(raw, F.lit(""))
        cols.append(raw.try_cast(field.dataType).alias(field.name))
    return cols


def _fields(line: Column, sep: str, schema: StructType, whole: str | None) -> Column:
    """The fields of a line. Those after the column ``whole`` are counted from the end, and it takes all between."""
    parts = F.split(line, _escape(sep))
    if whole is None:
        return parts
    before = schema.names.index(whole)
    after = len(schema) - before - 1
    spare = F.size(parts) - len(schema)
    middle = F.array_join(F.slice(parts, F.lit(before + 1), spare + 1), sep)
    cut = F.concat(F.slice(parts, 1, before), F.array(middle), F.slice(parts, F.size(parts) - after + 1, F.lit(after)))
    return F.when(spare > 0, cut).otherwise(parts)


def scan_delimited_lines(spark: SparkSession, paths: str | Sequence[str], schema: StructType, sep: str = ",",
                         trim: bool = True, whole: str | None = None) -> DataFrame:
    """Headerless, unquoted files read by field position. Fields past the schema are ignored.

    ``whole`` names a column that may hold the separator, such as a title with commas: the columns after it
    are then taken from the end of the line. Empty fields stay empty text. Short lines and values that do not parse
    give NULL fields; see :func:`tessera.plans.ratings.classify_rating_lines` for rejecting such lines.
    """
    lines = _read_lines(spark, paths)
    return lines.select(*_typed_fields(_fields(F.col("line"), sep, schema, whole), schema, trim))


def scan_mixed_delimiter(spark: SparkSession, paths: str | Sequence[str], schema: StructType,
                         seps: tuple[str, str] = ("::", ","), trim: bool = True) -> DataFrame:
    """Files whose separator varies by line: the first separator if the line holds it, else the second."""
    lines = _read_lines(spark, paths)
    line = F.col("line")
    fields = F.when(line.contains(seps[0]), F.split(line, _escape(seps[0]))).otherwise(
        F.split(line, _escape(seps[1])))
    return lines.select(*_typed_fields(fields, schema, trim))


def scan_typed_delimited(spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ";",
                         whole: str | None = None) -> DataFrame:
    """Headerless files with a declared schema; quotes, backslashes and white space are kept as they are.

    Empty, bad and missing fields become NULL. ``whole`` names a column that may hold the separator, such as a
    free text: the columns after it are then taken from the end of the line.
    """
    lines = _read_lines(spark, path)
    return lines.select(*_typed_fields(_fields(F.col("line"), sep, schema, whole), schema, trim=False, empty_is_null=True))


#: Types that text columns can turn out to be, narrowest first, with the form of their values.
INFERRED_TYPES = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]+|[0-9]*\.[0-9]+([eE][+-]?[0-9]+)?|[0-9]+\.)\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def column_types(rows: DataFrame) -> DataFrame:
    """The narrowest type that fits all values of each text column of ``rows``.

    Returns ``position`` (from 1), ``column_name``, ``data_type`` (one of :data:`INFERRED_TYPES`, else ``string``)
    and ``n_filled``, the number of values that are neither NULL nor empty; only those bear on the type, and a
    column without any is a ``string``. Each value becomes a set of bits, one for each type that it fits, and the
    bits that all values share are found in one aggregate, whose partial results take a few bytes a task.
    """
    found = []
    for i, name in enumerate(rows.columns):
        value = F.col(f"`{name}`")
        fits = F.lit(0)
        for bit, (kind, form) in enumerate(INFERRED_TYPES.items()):
            fits = fits.bitwiseOR(F.when(value.rlike(form) & value.try_cast(kind).isNotNull(), 1 << bit).otherwise(0))
        common = F.bit_and(F.when(value != "", fits))
        kind = F.lit("string")
        for bit, name_of in reversed(list(enumerate(INFERRED_TYPES))):
            kind = F.when(common.bitwiseAND(1 << bit) != 0, name_of).otherwise(kind)
        found.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), kind.alias("data_type"),
                              F.count(F.when(value != "", 1)).alias("n_filled")))
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def scan_csv_text(spark: SparkSession, path: str | Sequence[str], sep: str = ";", null: str = "") -> DataFrame:
    """CSV with a header, all columns as text; the unquoted text ``null`` stands for NULL."""
    return spark.read.options(header=True, sep=sep, multiLine=True, quote='"', escape='"', nullValue=null).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ";",
                      schema: StructType | None = None, null: str = "") -> DataFrame:
    """CSV with a header, each column with the type that its values have, or with a given schema.

    Without a schema the files are read once more to find the types, by :func:`column_types`. An empty value in a
    column of numbers, dates or times is NULL.
    """
    if schema is not None:
        return spark.read.schema(schema).options(header=True, sep=sep, multiLine=True, quote='"', escape='"', nullValue=null).csv(path)
    text = scan_csv_text(spark, path, sep, null)
    types = {r["column_name"]: r["data_type"] for r in column_types(text).collect()}
    return text.select(*[F.col(f"`{c}`") if types[c] == "string" else F.col(f"`{c}`").try_cast(types[c]).alias(c)
                         for c in text.columns])


def scan_word_list(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One entry per line; carriage returns removed, blank entries and duplicates dropped."""
    from tessera.plans.text import clean_word_list
    lines = _read_lines(spark, path).select(F.col("line").alias("word"))
    return clean_word_list(lines)


def _escape(sep: str) -> str:
    """``split`` takes a regular expression; escape the separator so '|' or '.' split literally."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)
