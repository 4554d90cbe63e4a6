"""Device ids of a log record: the identified-record test, the primary id and all ids.

A record carries up to 15 device ids: raw IMEI, MAC, OpenUDID, Android id and
IDFA, then the same five as MD5 and as SHA-1 digests. Each id is written with a
type prefix followed by a colon and a space, e.g. ``IM: 8600...``. Ids are
taken in the priority order below; blank values (empty or whitespace only) are
skipped and values are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import non_blank

# Device-id columns in priority order, with the prefix each id is written with.
DEVICE_ID_PREFIXES: tuple[tuple[str, str], ...] = (
    ("imei", "IM"), ("mac", "MAC"), ("openudid", "OP"), ("androidid", "AN"), ("idfa", "ID"),
    ("imeimd5", "IM5"), ("macmd5", "MAC5"), ("openudidmd5", "OP5"), ("androididmd5", "AN5"), ("idfamd5", "ID5"),
    ("imeisha1", "IM1"), ("macsha1", "MAC1"), ("openudidsha1", "OP1"), ("androididsha1", "AN1"), ("idfasha1", "ID1"),
)

DEVICE_ID_COLUMNS: tuple[str, ...] = tuple(c for c, _ in DEVICE_ID_PREFIXES)


def _prefixed(column: str, prefix: str) -> Column:
    return F.when(non_blank(column), F.concat(F.lit(prefix + ": "), F.col(column)))


def is_identified() -> Column:
    """True when at least one of the 15 device ids is non-blank.

    The ids are joined into one string first: it holds a non-whitespace
    character exactly when one of them does. One test instead of fifteen keeps
    the filter small for the optimizer, which reasons over every disjunct.
    """
    return non_blank(F.concat_ws("", *[F.col(c) for c in DEVICE_ID_COLUMNS]))


def primary_user_id() -> Column:
    """The first non-blank device id in priority order, prefixed; null if none."""
    return F.coalesce(*[_prefixed(c, p) for c, p in DEVICE_ID_PREFIXES])


def all_user_ids() -> Column:
    """Every non-blank device id of the record, prefixed, in priority order."""
    return F.array_compact(F.array(*[_prefixed(c, p) for c, p in DEVICE_ID_PREFIXES]))
