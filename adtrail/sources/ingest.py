"""Text sources: raw log lines, the app dictionary file, stop words, JSON log
lines and earlier profile text.

Every parser takes a DataFrame with one ``value string`` column (as produced by
``spark.read.text``) so the same code serves files, tables and streams. All
parsing is expressed with built-in functions and runs inside whole-stage code
generation; no line is ever handled in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import java_double, java_int
from ..functions.text import java_trim
from ..schema import LOG_FIELD_COUNT, LOG_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``value`` row per line."""
    return spark.read.text(path)


def log_sql(spark: SparkSession, log_path: str, query: str, view: str = "log") -> DataFrame:
    """Run a Spark SQL query over the stored Parquet log, visible to it as ``view``.

    The view is a session-scoped temporary view; the query is planned by
    Spark like any DataFrame job, so filters and column selection reach the
    Parquet scan.
    """
    spark.read.parquet(log_path).createOrReplaceTempView(view)
    return spark.sql(query)


def log_parse(lines: DataFrame) -> DataFrame:
    """Split comma-delimited log lines into the 85 typed log columns.

    Every comma separates fields, empty fields are kept and there is no
    quoting. A line splits into at most as many fields as it has characters.
    Lines with fewer than 85 fields are dropped and extra fields are ignored. String fields are kept exactly as written. Integer and
    double fields follow Java's parsing rules and become 0 or 0.0 when they do
    not parse (see :mod:`adtrail.functions.numbers`).
    """
    # At most as many fields as the line has characters, the last one holding
    # the rest of the line: a line of 84 bare commas is dropped, and a line of
    # 85 commas keeps ',' in its last field.
    fields = F.split(F.col("value"), ",", F.length("value"))
    parts = lines.select(fields.alias("f")).where(F.size("f") >= F.lit(LOG_FIELD_COUNT))
    return log_coerce(parts.select(*[F.col("f")[i].alias(f.name) for i, f in enumerate(LOG_SCHEMA.fields)]))


def log_coerce(raw: DataFrame) -> DataFrame:
    """Type a table of log strings: integers and doubles parsed Java-style, 0 on failure."""
    cols = []
    for field in LOG_SCHEMA.fields:
        kind = field.dataType.simpleString()
        if kind == "int":
            cols.append(java_int(field.name).alias(field.name))
        elif kind == "double":
            cols.append(java_double(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)


def _java_split_tabs(value: str) -> F.Column:
    """Split at every tab the way Java's one-argument split does: trailing empty fields drop."""
    return F.split(F.regexp_replace(F.col(value), "\t+\\z", ""), "\t", -1)


def app_dict_load(lines: DataFrame) -> DataFrame:
    """Parse the tab-separated dictionary file into ``appid, appname`` rows.

    Field 1 (zero-based) is the name and field 4 the id; both lose leading and
    trailing characters at or below U+0020 (U+3000 stays). Lines with fewer
    than five fields, or whose trimmed id is empty, are dropped. Repeated ids
    and repeated lines stay as separate rows.
    """
    parts = lines.select(_java_split_tabs("value").alias("f")).where(F.size("f") >= F.lit(5))
    return (parts.select(java_trim(F.col("f")[4]).alias("appid"), java_trim(F.col("f")[1]).alias("appname"))
            .where(F.col("appid") != F.lit("")))


def app_dict_load_raw(lines: DataFrame) -> DataFrame:
    """Parse the dictionary file untrimmed, one name per id.

    Every tab separates fields, trailing empty fields included; lines with
    fewer than five fields drop. Ids and names stay exactly as written, empty
    and blank ids included. When an id has several names the greatest by code
    point wins.
    """
    parts = lines.select(F.split(F.col("value"), "\t", -1).alias("f")).where(F.size("f") >= F.lit(5))
    return (parts.select(F.col("f")[4].alias("appid"), F.col("f")[1].alias("appname"))
            .groupBy("appid").agg(F.max("appname").alias("appname")))


def stopwords_load(words: DataFrame, column: str = "word") -> DataFrame:
    """The stop list as a set: one row per distinct word, compared exactly."""
    return words.select(F.col(column).alias("word")).distinct()


# Fields of the JSON log export that the province and city counts read.
JSON_LOG_FIELDS = "struct<provincename:string,cityname:string>"


# A string, or a number outside strings; and a sign that no JSON text holds.
_STRING_OR_NUMBER = r'("(?:[^"\\]|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
_MARK = "\x01"
# One of the fields, or a key written with escapes, with a number as its value.
_NUMBER_FIELD = r'"(?:provincename|cityname|[^"]*\\[^"]*)"\s*:\s*-?[0-9]'


def _parsed_line(line: F.Column) -> F.Column:
    """The fields of one JSON line, null where the line is not an object."""
    # Read as an array of one, so that text after the object makes the line invalid.
    whole = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{JSON_LOG_FIELDS}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def _numbers_as_text(line: F.Column) -> F.Column:
    """The line with its numbers in quotes, so that they are read as they are written."""
    marked = F.regexp_replace(line, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def json_fields(lines: DataFrame) -> DataFrame:
    """``provincename, cityname`` of each JSON log line, every line kept.

    A string field gives its decoded text, a number its JSON text, an object or
    array its compact JSON text; a missing field or JSON null gives null. A line
    that is not a JSON object gives nulls in both columns.
    """
    quoted = F.when(F.col("value").rlike(_NUMBER_FIELD), _parsed_line(_numbers_as_text(F.col("value"))))
    rows = lines.select(_parsed_line(F.col("value")).alias("plain"), quoted.alias("quoted"))

    def field(name: str) -> F.Column:
        plain, text = F.col(f"plain.{name}"), F.col(f"quoted.{name}")
        # Objects and arrays keep the numbers in them as numbers.
        return F.when(plain.isNotNull() & text.isNotNull() & ~text.rlike(r"^[\[{]"), text).otherwise(plain).alias(name)

    return rows.select(field("provincename"), field("cityname"))


# One stored tag count token: '(' tag ',' digits ')', the tag non-empty and comma-free.
_PROFILE_TOKEN = r"^\(([^,]+),([0-9]+)\)\z"


def profile_lines_parse(lines: DataFrame) -> DataFrame:
    """Parse ``id (tag,n) (tag,n) ...`` lines into ``user_id, tag, weight`` rows.

    Lines split at every single space; the first token is the id. Each later
    token of the exact form ``(tag,n)`` with a comma-free tag and a count that
    fits a 32-bit integer gives a row; other tokens (empty ones from double
    spaces, malformed ones, pieces of tags that hold a space) are dropped.
    """
    tokens = lines.select(F.split(F.col("value"), " ", -1).alias("t"))
    exploded = tokens.select(F.col("t")[0].alias("user_id"), F.posexplode(F.col("t")).alias("pos", "token"))
    valid = exploded.where((F.col("pos") > F.lit(0)) & F.col("token").rlike(_PROFILE_TOKEN))
    weight = F.regexp_extract("token", _PROFILE_TOKEN, 2).try_cast("int")
    return (valid.select("user_id", F.regexp_extract("token", _PROFILE_TOKEN, 1).alias("tag"),
                         weight.cast("bigint").alias("weight"))
            .where(F.col("weight").isNotNull()))
