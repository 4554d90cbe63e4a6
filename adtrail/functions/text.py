"""String predicates and measures that follow Java string semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import LOG_SCHEMA

# A character that Java's Character.isWhitespace rejects: space, tab, line
# breaks, U+3000 and the other Unicode space separators except no-break spaces.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# Characters that Java's String.trim removes from both ends: U+0000 to U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def non_blank(col: Column | str) -> Column:
    """True when the string holds at least one non-whitespace character.

    Null and empty strings are blank. The plain ``!= ''`` test is kept beside the
    regex so that Parquet can still skip row groups of empty values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce((c != F.lit("")) & c.rlike(_NON_WHITESPACE), F.lit(False))


def explode_kept(df, keep, array: Column, name: str):
    """``keep`` columns plus one ``name`` row per non-null element of ``array``.

    Equal to exploding and dropping null elements. It is written with the outer
    explode because the optimizer copies the array expression of a plain
    explode into an extra filter, which is costly to plan for the long
    expressions that build tag and id arrays over log columns.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def java_trim(col: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends (U+3000 stays)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _JAVA_TRIM, "")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts as two."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)


def log_with_defaults(log):
    """Read null log strings as '' and null log numbers as 0, as text ingest would.

    Columns other than the 85 log columns pass through unchanged. Catalyst prunes
    the projections a query does not use, so this costs nothing for them.
    """
    kinds = {f.name: f.dataType.simpleString() for f in LOG_SCHEMA.fields}
    cols = []
    for name in log.columns:
        kind = kinds.get(name)
        if kind == "string":
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        elif kind == "int":
            cols.append(F.coalesce(F.col(name), F.lit(0)).alias(name))
        elif kind == "double":
            cols.append(F.coalesce(F.col(name), F.lit(0.0)).alias(name))
        else:
            cols.append(F.col(name))
    return log.select(*cols)
