r"""CSV hand-off of reports: export with a header and NULL for missing values, and read back.

Exports put a header line in every part file, write SQL null as ``NULL``, an
empty string as an empty quoted field, timestamps as ``YYYY-MM-DD HH:MM:SS``,
and escape quotes inside text by doubling them, so JSON samples survive. The
text ``NULL`` itself is written as ``\NULL`` (``\NULL`` as ``\\NULL``, and so on).
``read_unescaped_export`` reads older exports whose JSON cells have unescaped
inner quotes. No CSV quoting mode can split such lines reliably (a cell may
contain ``", "``), but the JSON cell is always the last field: the leading
fields are taken one by one and the rest of the line, without its enclosing
quotes, is the last cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NULL"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Texts that a reader could take for a missing value, or for the written form of one.
NULL_LIKE = r"\A\\*NULL\z"


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _csv_options() -> dict:
    return {
        "header": "true",
        "nullValue": NULL_TEXT,
        "emptyValue": '""',
        "quote": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "lineSep": "\n",
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "timestampFormat": CSV_TIMESTAMP_FORMAT,
    }


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder (one header line per part file)."""
    kept = {c: F.when(F.col(c).rlike(NULL_LIKE), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in _texts(df.schema)}
    df.withColumns(kept).write.mode("errorifexists").options(**_csv_options()).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with an explicit schema (no inference)."""
    opts = _csv_options()
    opts.pop("emptyValue")
    read = spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").option("multiLine", "true").csv(path)
    return read.withColumns({c: F.when(F.col(c).rlike(NULL_LIKE), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c))
                             for c in _texts(schema)})


# One leading field: NULL, a quoted text without quotes inside, or a bare token.
_FIELD = r'("[^"]*"|[^,"]*)'


def read_unescaped_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export whose last column may hold unescaped quotes; header lines are skipped."""
    names = [f.name for f in schema.fields]
    pattern = "^" + ",".join([_FIELD] * (len(names) - 1)) + ",(.*)$"
    header = ",".join(names)
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    raw = lines.select(*[F.regexp_extract("value", pattern, i + 1).alias(n) for i, n in enumerate(names)],
                       F.col("value").rlike(pattern).alias("_ok"))
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
        text = (F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string"))
                .when(quoted, F.expr(f"substring(`{f.name}`, 2, length(`{f.name}`) - 2)"))
                .otherwise(c))
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            value = F.to_timestamp_ntz(text, F.lit(CSV_TIMESTAMP_FORMAT))
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.cast(f.dataType)
        out.append(value.alias(f.name))
    # As a filter the check stays in the plan whatever columns are read.
    malformed = F.raise_error(F.lit(f"malformed export line in {path}")).cast("boolean")
    return raw.where(F.when(F.col("_ok"), F.lit(True)).otherwise(malformed)).select(*out)


def _quoted(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(NULL_TEXT)).otherwise(F.concat(F.lit('"'), F.col(c), F.lit('"')))


def _bare(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))


def unescaped_lines(df: DataFrame) -> DataFrame:
    """Lines in the style of older exports: text quoted, inner quotes left as they are, ``NULL`` for null."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(_quoted(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            parts.append(F.when(F.col(f.name).isNull(), F.lit(NULL_TEXT)).otherwise(
                F.concat(F.lit('"'), F.date_format(f.name, CSV_TIMESTAMP_FORMAT), F.lit('"'))))
        else:
            parts.append(_bare(f.name))
    return df.select(F.concat_ws(",", *parts).alias("value"))


def write_unescaped_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as such an older-style export, with a header line in every part file.

    Each line is one CSV value that is never quoted, under a column named like the header line.
    """
    (unescaped_lines(df).toDF(",".join(df.columns)).write.mode("errorifexists")
     .options(header="true", sep="\u0001", quote="", escapeQuotes="false", ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false", emptyValue="").csv(path))
