"""CSV export files: records by header name, with quoted multi-line fields.

The input is one row per file (``file_name, body``), as from a table of file
bodies or from ``read_csv_files`` over a folder.  Records are cut from each
body by one regular expression that honours RFC 4180 quoting (a quoted field
may hold commas, line breaks and doubled quotes), so a file is parsed inside
one task with no shuffle.  Possessive quantifiers keep the regex engine from
backtracking over long fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.arrays import explode_present

# One field: a quoted part (doubled quotes inside) if it starts with a quote, then a run
# of other characters, in which quotes, and carriage returns before no line feed, stand
# for themselves.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+'
# One record: fields separated by commas, ended by LF, CRLF or the end of text.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Fields of one record that a comma was put in front of: each follows a comma.
FIELD_PATTERN = rf',((?:{_QUOTED})?+[^,]*+)'

EXPORT_COLUMNS = [
    "id", "name", "host_id", "host_since", "host_location", "neighbourhood", "latitude", "longitude",
    "room_type", "price", "minimum_nights", "number_of_reviews",
]
INTEGER_COLUMNS = {"id": "bigint", "host_id": "bigint", "minimum_nights": "int", "number_of_reviews": "int"}
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, body``: each CSV file under ``path`` as one row."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )


def _unquote(field: Column) -> Column:
    """The field's text; what follows a closing quote is kept behind it."""
    quoted = F.regexp_extract(field, f"^{_QUOTED}", 0)
    inner = F.replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit('""'), F.lit('"'))
    whole = F.concat(inner, F.substring(field, F.length(quoted) + 1, F.length(field)))
    text = F.when(field.startswith('"') & (quoted != ""), whole).otherwise(field)
    return F.when(text != "", text)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), _unquote)


def split_records(files: DataFrame) -> DataFrame:
    """``file_name, record_no, header, fields``: one row per record after the
    header (record_no 1 first), each carrying its file's header fields.

    The header comes from the same parsed array as the records, so a file is
    parsed once and no join matches records to headers.  Blank lines are not
    records; a leading byte-order mark is ignored.
    """
    body = F.regexp_replace("body", "^\ufeff", "")
    records = F.filter(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    parsed = files.select("file_name", records.alias("records"))
    with_header = parsed.select("file_name", "records", _fields(F.col("records")[0]).alias("header"))
    exploded = explode_present(with_header, F.col("records"), "record", "file_name", "header", position="record_no")
    return exploded.where(F.col("record_no") > 0).select(
        "file_name", F.col("record_no").cast("int"), "header", _fields(F.col("record")).alias("fields")
    )


def parse_integer(text: Column | str, kind: str) -> Column:
    """A plain integer of type ``kind``; other text, or one out of range, is NULL."""
    value = (F.col(text) if isinstance(text, str) else text).cast("string")
    return F.when(value.rlike(PLAIN_INTEGER), value.try_cast(kind))


def _typed(value: Column, column: str) -> Column:
    return parse_integer(value, INTEGER_COLUMNS[column]) if column in INTEGER_COLUMNS else value


def ingest_listing_csv(files: DataFrame) -> DataFrame:
    """One row per record: ``file_name, record_no`` and the twelve export
    columns picked by header name: of equal names the first counts, and other
    or unnamed columns are passed over.  Integer columns hold NULL unless the text
    is a plain integer; other columns keep their text, edge spaces included;
    an empty field is NULL.  The schema is fixed, never inferred."""
    rows = split_records(files)
    def value(column: str) -> Column:
        return F.get("fields", (F.array_position("header", column) - 1).cast("int"))

    return rows.select("file_name", "record_no", *[_typed(value(c), c).alias(c) for c in EXPORT_COLUMNS])


def ingest_listing_csv_line_mode(files: DataFrame) -> DataFrame:
    """Default-reader view of the files: every physical line is a record.

    This is how a CSV reader with only ``header`` and ``inferSchema`` set sees
    the files: a quoted field that spans lines is cut in two, and a doubled
    quote is not an escape (the default escape is a backslash).  Columns are
    taken by header position and kept as text, so later steps type them.
    """
    body = F.regexp_replace("body", "^\ufeff", "")
    lines = explode_present(files, F.split(body, "\r?\n", -1), "line", "file_name", position="line_no")
    lines = lines.where(F.col("line") != "")
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    parsed = lines.select(
        "file_name", F.col("line_no").cast("int"), F.from_csv("line", schema, {"mode": "PERMISSIVE"}).alias("r")
    )
    return parsed.where(F.col("line_no") > 0).select("file_name", "line_no", "r.*")


def read_listing_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV export files read by Spark's CSV source, typed like ``ingest_listing_csv``.

    With ``multi_line`` (the default) quoted fields may span lines and a
    doubled quote stands for one quote; each file is then read by one task.
    ``multi_line=False`` is the default reader's view, one record per
    physical line.  The schema is given, never inferred, so there is no extra
    pass over the data; values keep their edge spaces and an empty field is NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS)
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if multi_line:
        reader = reader.option("multiLine", "true").option("escape", '"')
    rows = reader.csv(path)
    return rows.select(
        F.col("_metadata.file_path").alias("file_name"), *[_typed(F.col(c), c).alias(c) for c in EXPORT_COLUMNS]
    )
