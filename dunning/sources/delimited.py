"""Delimited text files that read back exactly as they were written.

Every record is one line.  Inside a field a backslash is written as ``\\\\``, a line feed as
``\\n`` and a carriage return as ``\\r``; a missing value is ``\\N``, which no text can
produce, so it differs from an empty field.  Quotes inside a field are doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "\\N"


@dataclass(frozen=True)
class TextFormat:
    """How a receiver wants its files.  An encoding other than UTF-8 must extend ASCII and
    hold every character of the data."""

    delimiter: str = ";"
    quote: str = '"'
    header: bool = True
    encoding: str = "UTF-8"
    date_format: str = "yyyy-MM-dd"
    decimal_mark: str = "."

    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.delimiter, "quote": self.quote, "escape": self.quote, "header": self.header,
            "encoding": self.encoding, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _to_text(field: T.StructField, fmt: TextFormat) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        text = F.date_format(column, fmt.date_format)
    elif isinstance(field.dataType, T.DecimalType):
        text = F.replace(column.cast("string"), F.lit("."), F.lit(fmt.decimal_mark))
    else:
        text = column.cast("string")
        for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(MISSING)).alias(field.name)


def _from_text(field: T.StructField, fmt: TextFormat) -> Column:
    text = F.when(F.col(field.name) != MISSING, F.col(field.name))
    if isinstance(field.dataType, T.DateType):
        return F.to_date(text, fmt.date_format).alias(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return F.replace(text, F.lit(fmt.decimal_mark), F.lit(".")).cast(field.dataType).alias(field.name)

    def unescape(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Between doubled backslashes, every backslash starts a line break.
    plain = F.array_join(F.transform(F.split(text, r"\\\\"), unescape), "\\")
    return plain.cast(field.dataType).alias(field.name)


def write_delimited(df: DataFrame, path: str, fmt: TextFormat = TextFormat()) -> None:
    """Write text files in place of those of an earlier run."""
    text = df.select(*[_to_text(field, fmt) for field in df.schema])
    text.write.mode("overwrite").options(**fmt.options(), quoteAll=True, emptyValue="").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, fmt: TextFormat = TextFormat()) -> DataFrame:
    """Read files that ``write_delimited`` wrote with the same format; a broken line is an error."""
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in schema])
    rows = spark.read.options(**fmt.options(), nullValue=MISSING, emptyValue="", mode="FAILFAST").schema(texts).csv(path)
    return rows.select(*[_from_text(field, fmt) for field in schema])
