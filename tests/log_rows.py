"""Small ad logs for tests, and plain-Python readings of their ids and times."""

from __future__ import annotations

import re
from datetime import datetime

from adtrail.schema import LOG_SCHEMA

PREFIXES = {"imei": "IM", "mac": "MAC", "openudid": "OP", "androidid": "AN", "idfa": "ID"}
ID_COLUMNS = {f"{column}{ending}": f"{prefix}{sign}" for ending, sign in (("", ""), ("md5", "5"), ("sha1", "1")) for column, prefix in PREFIXES.items()}
# White space that can't make up an id; no-break spaces can.
BLANK = re.compile("[\\t-\\r\\x1c-\\x20  -  -    　]*")


def log_of(spark, rows: list[dict]):
    """A log with the given values; other numbers are 0 and other strings empty."""
    blank = {"string": "", "int": 0, "double": 0.0}
    kinds = {f.name: f.dataType.simpleString() for f in LOG_SCHEMA.fields}
    return spark.createDataFrame([tuple(r.get(c, blank[k]) for c, k in kinds.items()) for r in rows], LOG_SCHEMA)


def device_ids(row) -> list[str]:
    """Every device id of a log row, first one first."""
    return [f"{prefix}: {row[c]}" for c, prefix in ID_COLUMNS.items() if not BLANK.fullmatch(row[c] or "")]


def seconds(text: str | None) -> int | None:
    """Seconds since 1970 of a valid log time."""
    if not text or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return int((datetime.strptime(text, "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1)).total_seconds())
    except ValueError:
        return None


def is_impression(row) -> bool:
    return row["requestmode"] == 2 and row["iseffective"] == 1


def is_click(row) -> bool:
    return row["requestmode"] == 3 and row["iseffective"] == 1
