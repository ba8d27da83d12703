"""Header-led delimited files: tab-separated by default, comma on request.

An unquoted empty field is a missing value; a quoted empty field is empty
text.

Reading declares the schema instead of inferring it.  Every field is first
read as text, so a field equal to one of the null tokens becomes NULL and
every other field keeps its exact text (blanks and case included) before it
is cast to its declared type.  A line with too many or too few fields, or a
value that does not parse as its type, fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field separator of each supported format name.
FORMATS = {"tsv": "\t", "csv": ","}

# Field texts read as missing by default.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN")

# Stands in for "no null value" in Spark's reader; never a real field.
_NO_NULL = "\u0000\u0001poolscope-no-null\u0001\u0000"


def separator(fmt: str) -> str:
    try:
        return FORMATS[fmt]
    except KeyError:
        raise ValueError(f"unknown delimited format {fmt!r}; expected one of {sorted(FORMATS)}") \
            from None


def write_delimited(df: DataFrame, path: str, fmt: str = "tsv") -> None:
    """Write ``df`` as a folder of part files, each with a header row, replacing what ``path`` held.

    Empty text is written as an empty quoted field (``""``) and a missing
    value as nothing, so a reader can tell them apart; blanks are kept and
    quotes are escaped by doubling."""
    sep = separator(fmt)
    (df.write.mode("overwrite")
     .option("header", True).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "tsv",
                   null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read a header-led delimited file into ``schema``'s columns and types."""
    sep = separator(fmt)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])
    raw = (spark.read.schema(text_schema)
           .option("header", True).option("sep", sep)
           .option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("mode", "FAILFAST")
           .option("enforceSchema", False)
           .option("nullValue", _NO_NULL).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    tokens = list(null_tokens)
    cols = []
    for f in schema:
        text = F.when(~F.col(f.name).isin(tokens), F.col(f.name))
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
            continue
        typed = text.try_cast(f.dataType)
        bad = text.isNotNull() & typed.isNull()
        cols.append(F.when(bad, F.raise_error(F.concat(
            F.lit(f"value does not parse as {f.dataType.simpleString()} in column {f.name}: "),
            text))).otherwise(typed).alias(f.name))
    return raw.select(*cols)
