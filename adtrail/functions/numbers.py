"""Parsing of log text fields into numbers, with Java's rules and a 0 default.

Text ingest turns a field that does not parse into 0 (integers) or 0.0
(doubles). The accepted grammars follow Java's ``Integer.parseInt`` and
``Double.parseDouble``; Spark's own casts are more lenient (they trim and accept
``inf``), so each cast is guarded by a pattern first.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import java_trim

# Optional sign and digits, to the very end of the text (``\z``: a trailing line
# break does not match): ' 1', '1.0' and '1\r' do not parse.
_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Integer.parseInt reads any decimal digit of the Basic Multilingual Plane
# (full-width, Arabic-Indic, Devanagari, ...) by its digit value. These are the
# characters of Unicode category Nd below U+10000 and their ASCII digits.
_BMP_DIGITS = "".join(chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) == "Nd")
_ASCII_OF_BMP_DIGITS = "".join(str(unicodedata.digit(ch)) for ch in _BMP_DIGITS)

# Java's decimal floating literal after trimming: optional sign, NaN, Infinity or
# digits with an optional fraction and exponent, then an optional f/F/d/D suffix.
_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"


def java_int(col: Column | str) -> Column:
    """Parse a 32-bit integer; anything else, including overflow, gives 0.

    Decimal digits of other scripts count by their value, as in Java.
    """
    text = F.col(col) if isinstance(col, str) else col
    c = F.translate(text, _BMP_DIGITS, _ASCII_OF_BMP_DIGITS)
    parsed = F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))
    # Most fields of a log are empty or 0, which two comparisons settle.
    return F.when((text == "") | (text == "0"), F.lit(0)).otherwise(F.coalesce(parsed, F.lit(0)))


def java_double(col: Column | str) -> Column:
    """Parse a double the way Java does; anything else gives 0.0.

    Leading and trailing characters at or below U+0020 are ignored, a type
    suffix is allowed, and ``NaN`` / ``Infinity`` parse; ``inf`` and ``nan`` do not.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = java_trim(c)
    body = F.regexp_replace(t, r"[fFdD]\z", "")
    parsed = F.when(t.rlike(_DOUBLE_PATTERN), body.try_cast("double"))
    return F.when((c == "") | (c == "0") | (c == "0.0"), F.lit(0.0)).otherwise(F.coalesce(parsed, F.lit(0.0)))
