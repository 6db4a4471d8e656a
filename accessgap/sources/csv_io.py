"""CSV stage files: multi-part writes, typed reads and one-file exports.

Every write and read uses the same options, so text survives a round trip:
white space at either end of a value is kept, quotes are doubled inside
quoted values, a NULL is an empty unquoted field and an empty string is
``""``.  Typed reads take columns by position and parse each value leniently,
so a bigint written as ``34708.0`` reads back as 34708.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A quoted empty field is read as this marker and turned back into "" after
# parsing, since the reader would otherwise take it for NULL.
_EMPTY_MARK = "\u0000empty\u0000"
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {
    **_COMMON,
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def write_csv_parts(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write CSV parts with a header, replacing any earlier output at ``path``."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def export_single_csv(
    df: DataFrame, path: str, order_by: list[Column | str], *, bom: bool = False
) -> None:
    """Write a bounded table as one CSV file (one part in ``path``) in the given order.

    With ``bom`` the file starts with a UTF-8 byte order mark, as spreadsheet
    tools expect.  Only for reports of bounded size, such as a top-k table.
    """
    out = df
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out = out.repartition(1).sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _parse(c: Column, dtype: T.DataType) -> Column:
    c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return c.try_cast("decimal(38,8)").try_cast(dtype)
    return c.try_cast(dtype)


def drop_header_lines(df: DataFrame, column: str, header_text: str | None = None) -> DataFrame:
    """Drop repeated header lines of concatenated parts; NULL cells pass."""
    text = header_text if header_text is not None else column
    return df.where(~F.col(column).eqNullSafe(F.lit(text)))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV parts with columns bound by position to ``schema``.

    The first line of each part is its header.  Header lines repeated inside
    a part (left by merging parts) are dropped, and values are parsed
    leniently into the schema's types.
    """
    raw_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.schema(raw_schema).options(**READ_OPTIONS, enforceSchema="true").csv(path)
    first = schema.fields[0].name
    raw = drop_header_lines(raw, first)
    return raw.select(*[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def strip_qualifiers(df: DataFrame) -> DataFrame:
    """Keep the text after the last dot of each column name (``t.col`` -> ``col``)."""
    names = [c.replace(BOM, "").split(".")[-1] for c in df.columns]
    return df.toDF(*names)


def read_csv_named(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export by header names (qualifiers stripped) into ``schema``'s types."""
    raw = spark.read.options(**READ_OPTIONS, inferSchema="false").csv(path)
    raw = strip_qualifiers(raw)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(*[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def register_csv_view(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Define (or replace) temp view ``name`` over a CSV folder, columns by position.

    Header lines are skipped, quoted values stay intact and numbers are
    parsed leniently into the schema's types.
    """
    df = read_csv_typed(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df
