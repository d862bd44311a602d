"""Delimited text files that keep every value.

Plain text files lose values in small ways: a line break splits a row, quotes and
separators shift columns, and empty text turns into null.  Here such characters are
written as two-character codes that begin with a backslash, and null as ``\\N``, which
no text can equal.  Every row is one line, so large files can be read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

#: What stands for a character within text; the backslash comes first, as the others add some.
CODES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "|": "\\p", '"': "\\q", "\0": "\\0"}
EMPTY = "\\E"
OPTIONS = {
    "sep": "|",
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _nested(dtype: DataType) -> bool:
    return isinstance(dtype, (ArrayType, MapType, StructType))


def coded(text: Column) -> Column:
    """Text as it stands in a field."""
    out = text
    for plain, code in CODES.items():
        out = F.replace(out, F.lit(plain), F.lit(code))
    return F.when(text == "", EMPTY).otherwise(out)


def decoded(field: Column) -> Column:
    """The text that ``coded`` wrote."""

    def plain(part: Column) -> Column:
        for char, code in list(CODES.items())[1:]:
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    # Between two doubled backslashes every code stands alone.
    parts = F.transform(F.split(field, r"\\\\"), plain)
    return F.when(field == EMPTY, "").otherwise(F.when(field.isNotNull(), F.array_join(parts, "\\")))


def write_delimited(frame: DataFrame, path: str) -> None:
    """Write ``frame`` to a new folder; lists, maps and records become JSON text."""
    columns = []
    for field in frame.schema:
        value = F.to_json(field.name) if _nested(field.dataType) else F.col(field.name)
        is_text = _nested(field.dataType) or isinstance(field.dataType, StringType)
        columns.append((coded(value) if is_text else value).alias(field.name))
    frame.select(*columns).write.options(**OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read files of ``write_delimited`` with a declared schema.

    ``options`` are Spark's reader options and replace those of the format.  A header
    or a value that does not fit the schema fails the job.
    """
    fields = [StructField(f.name, StringType() if _nested(f.dataType) else f.dataType) for f in schema]
    checks = {"enforceSchema": "false", "mode": "FAILFAST"}
    rows = spark.read.schema(StructType(fields)).options(**{**OPTIONS, **checks, **options}).csv(path)

    def value(field: StructField) -> Column:
        if _nested(field.dataType):
            return F.from_json(decoded(F.col(field.name)), field.dataType)
        return decoded(F.col(field.name)) if isinstance(field.dataType, StringType) else F.col(field.name)

    return rows.select(*[value(f).alias(f.name) for f in schema])
