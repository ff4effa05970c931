"""Reading delimited text extracts under a declared schema.

Every field is read as text and then converted with ``try_*`` functions, so a
malformed value becomes NULL instead of failing the load (Spark's ANSI mode
would raise on a plain cast).  Records are split on LF only, so a CR inside a
value (or ending the last field) is kept as data instead of ending the record;
this keeps files splittable, unlike ``multiLine``.  In a file whose header line
ends in CRLF, the CR before each LF is part of the line end and is dropped from
the last field.  Every file loses its first line and no other, also where a data
row repeats a header.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.dates import parse_us_date


def _typed(df: DataFrame, schema: T.StructType, date_format: str | None = None) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            if date_format == "M/d/yyyy":
                cols.append(parse_us_date(c).alias(f.name))
            else:
                cols.append(F.try_to_date(c, date_format or "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


# A field after its comma: quoted with doubled inner quotes, or anything up to the next comma.
_CSV_FIELD = r''',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'''


#: Files whose header lines are read at the same time.
_OPEN_FILES = 16


def _first_lines(spark: SparkSession, files: list[str], line_sep: str) -> list[str | None]:
    """The first line of each file; None for an empty one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(file: str) -> str | None:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        reader = jvm.org.apache.hadoop.util.LineReader(codec.createInputStream(stream) if codec else stream, conf, bytearray(line_sep.encode()))
        try:
            text = jvm.org.apache.hadoop.io.Text()
            return text.toString().removeprefix("\ufeff") if reader.readLine(text) else None
        finally:
            reader.close()

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        return list(pool.map(read, files))


def _lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame | None:
    """All lines below the headers as ``value``, without the CR of a CRLF line end.

    Lines that equal a header can't be told from it, nor from each other, so as many of them
    are left out as there are files with that header. Counting them reads the text once more.
    """
    lines = spark.read.option("lineSep", line_sep).text(path)
    files = lines.inputFiles()
    headers = {file: line for file, line in zip(files, _first_lines(spark, files, line_sep)) if line is not None}
    if not headers:
        return None
    crlf = [file for file, line in headers.items() if line_sep == "\n" and line.endswith("\r")]
    in_crlf = F.lit(bool(crlf)) if len(crlf) in (0, len(headers)) else F.input_file_name().isin(crlf)
    lines = lines.select("value", in_crlf.alias("crlf"))
    known = Counter((line, file in set(crlf)) for file, line in headers.items())
    left_out = spark.createDataFrame([(line, end, n) for (line, end), n in known.items()], "value string, crlf boolean, files long")
    is_header = F.col("value").isin(list({line for line, _ in known}))
    repeated = (
        lines.where(is_header).groupBy("value", "crlf").agg(F.count("*").alias("n")).join(F.broadcast(left_out), ["value", "crlf"], "left")
        .select("value", F.explode(F.array_repeat("crlf", (F.col("n") - F.coalesce("files", F.lit(0))).cast("int"))).alias("crlf"))
    )
    below = lines.where(~is_header).unionByName(repeated)
    text = F.col("value")
    return below.select(F.when(F.col("crlf") & text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text).alias("value"))


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    null_value: str | None = "\\N",
    line_sep: str = "\n",
) -> DataFrame:
    """Comma-separated text with one header row, optional ``"`` quoting and doubled inner quotes.

    Columns bind by position to ``schema``. ``null_value`` reads as NULL only where it is
    unquoted, and an empty field as empty text. Fields are cut out here because Spark's
    reader of delimited text does not tell quoted values from unquoted ones.
    """
    lines = _lines(spark, path, line_sep)
    if lines is None:
        return spark.createDataFrame([], schema)
    # Only lines with a quote need the pattern, which takes several times as long as a split.
    with_quotes = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_CSV_FIELD), F.lit(1))
    fields = lines.where("value <> ''").select(F.when(F.col("value").contains('"'), with_quotes).otherwise(F.split("value", ",")).alias("f"))

    def value(i: int) -> Column:
        field = F.get("f", F.lit(i))
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        plain = F.when(quoted, inner).otherwise(field)
        return plain if null_value is None else F.when(field != null_value, plain)

    return _typed(fields.select(*(value(i).alias(n) for i, n in enumerate(schema.names))), schema)


def load_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    date_format: str = "M/d/yyyy",
    null_value: str | None = None,
    line_sep: str = "\n",
) -> DataFrame:
    """Tab-separated text with a header and no quoting; empty fields and ``null_value`` read as NULL.

    Date columns of ``schema`` are parsed with ``date_format``; anything else
    in them becomes NULL.  Lines are split here because Spark's reader of delimited
    text drops lines that hold nothing but tabs and spaces, which are rows of NULLs.
    Lines without any character are no rows.
    """
    lines = _lines(spark, path, line_sep)
    if lines is None:
        return spark.createDataFrame([], schema)
    fields = lines.select(F.split("value", "\t").alias("f")).where(F.size("f") > (0 if len(schema) == 1 else 1))
    nulls = ["", *([] if null_value is None else [null_value])]
    field = [F.get("f", F.lit(i)) for i in range(len(schema))]
    raw = fields.select(*(F.when(~f.isin(nulls), f).alias(n) for f, n in zip(field, schema.names)))
    return _typed(raw, schema, date_format)
