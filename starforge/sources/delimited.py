"""Headered, semicolon-separated UTF-8 text: files on storage and landed lines.

Two readers with the same rules:

* ``read_delimited`` reads files with Spark's CSV source (splittable, parallel),
  each by its own header.
* ``parse_landed_lines`` reads files that arrive as a table of lines (one row
  per line, tagged with the file they belong to). Each file's own header names
  its columns, so files with a byte-order mark or another column order are
  read correctly; splitting and unquoting are regular expressions evaluated
  per row on the JVM, so a file of any size spreads over many tasks.

Rules: ';' inside double quotes is text, doubled quotes are one quote, a
trailing carriage return is not data, an empty field (quoted or not) is NULL,
spaces and case are kept, and a short line gets NULL trailing fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote as decode_url

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import first_line

BOM = "\ufeff"

# Files whose headers are looked at at the same time.
HEADER_READERS = 32

# One field: a quoted run (doubled quotes inside; an unclosed quote runs to the
# end of the line) or an unquoted run without ';'. A field starts at the line's
# start or right after a ';' (a look-behind, so empty fields are never skipped).
_FIELD = r'(?<=^|;)("(?:[^"]++|"")*+(?:"|$)|[^;]*+)'


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    required: Sequence[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read headered ';' text as all-string columns, selected by header name.

    A leading byte-order mark is dropped from the first header name. Files whose
    headers differ are read apart and put together by name; a column that a
    file lacks is NULL in its rows. With ``required``, a header name missing
    from any file is an error and the result holds exactly those columns in
    that order. Before the read, the first line of every file is looked at.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    whole = reader.csv(path)
    groups = _files_by_header(spark, whole)
    parts = [_named(df, required) for df in ([whole] if len(groups) < 2 else map(reader.csv, groups))]
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def _files_by_header(spark: SparkSession, df: DataFrame) -> list[list[str]]:
    """The files behind ``df``, those with equal headers together; files without any line are left out."""
    files = sorted(decode_url(f) for f in df.inputFiles())
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(partial(first_line, spark), files))
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, headers):
        if header is not None:
            groups.setdefault(header.lstrip(BOM).rstrip("\r"), []).append(file)
    return list(groups.values())


def _named(df: DataFrame, required: Sequence[str] | None) -> DataFrame:
    df = df.select(*[F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in df.columns])
    if required is None:
        return df
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required header names missing: {missing}")
    return df.select(*required)


def write_delimited(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with headered ';' text that reads back to the same rows.

    NULL and empty become empty fields; values with ';', a quote or a line
    break are quoted with inner quotes doubled; edge spaces are kept.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def split_fields(line: str | Column) -> Column:
    """The raw fields of one delimited line (quotes still on), as an array."""
    text = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(text, F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Drop a field's outer quotes and undouble inner ones; an empty result is NULL."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', "")
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.nullif(value, F.lit(""))


def clean_line(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    text = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(text, "\r$", "")


def parse_landed_lines(
    lines: DataFrame,
    required: Sequence[str],
    file_col: str = "delivery_id",
    line_no_col: str = "line_no",
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of files landed as a table of lines; line 1 of each file is its header.

    Blank data lines are skipped. Each required column is taken from the
    position its name has in the file's own header; a file whose header lacks
    a required name, or is not among ``lines``, raises. ``keep`` carries
    columns of the line table along.
    """
    text = clean_line(line_col)
    headers = lines.filter(F.col(line_no_col) == 1).select(
        F.col(file_col).alias("_h_file"),
        F.transform(split_fields(F.regexp_replace(text, f"^{BOM}", "")), lambda f: unquote(f)).alias("_names"),
    )
    positions = headers.select(
        "_h_file", *[F.array_position("_names", F.lit(c)).alias(f"_p_{i}") for i, c in enumerate(required)]
    )
    data = lines.filter((F.col(line_no_col) > 1) & (F.trim(text) != "")).select(
        *keep, F.col(file_col).alias("_d_file"), split_fields(text).alias("_fields")
    )
    # One header row per file. A left join keeps the lines of a file without a header, so that they raise below.
    joined = data.join(positions, data["_d_file"] == positions["_h_file"], "left")
    missing = F.greatest(*[(F.col(f"_p_{i}") == 0).cast("int") for i in range(len(required))])
    checked = joined.withColumn(
        "_ok",
        F.when(F.col("_h_file").isNull(), F.raise_error(F.lit("a landed file has lines but no header")))
        .when(missing == 1, F.raise_error(F.lit("a landed file lacks a required header name")))
        .otherwise(F.lit(True)),
    )
    values = [
        unquote(F.try_element_at(F.col("_fields"), F.col(f"_p_{i}").cast("int"))).alias(c)
        for i, c in enumerate(required)
    ]
    return checked.filter(F.col("_ok")).select(*keep, *values)


def field_count(line: str | Column) -> Column:
    return F.size(split_fields(clean_line(line)))
