"""Text rules shared by every job, as JVM-side column expressions."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or exponent notation with an optional sign, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks, as ``trim`` does)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


@cache
def _accented_letters() -> tuple[str, str]:
    """All letters that Unicode composes of one sign and combining marks, and those signs, place by place."""
    plain = {}
    for code in range(0xA0, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        signs = [c for c in parts if not unicodedata.category(c).startswith("M")]
        if len(signs) == 1 and len(parts) > 1:
            plain[chr(code)] = signs[0]
    return "".join(plain), "".join(plain.values())


def folded_label(c: Column | str) -> Column:
    """A label's comparison form: lower case, without accents and without white space at either end.

    Accents are combining marks, also those inside composed letters. Folding a folded label changes nothing.
    """
    return trim_space(F.regexp_replace(F.translate(F.lower(_col(c)), *_accented_letters()), r"\p{M}+", ""))


def has_content(c: Column | str) -> Column:
    """True when the text is non-null and holds a character other than white space."""
    return _col(c).isNotNull() & _col(c).rlike(r"\S")


def number_from_text(c: Column | str) -> Column:
    """Double value of measurement text, or null when the text is not a number.

    The text is trimmed; decimal or exponent notation with an optional sign
    gives its value and ``NaN`` gives NaN. Anything else (empty text, ``n/a``,
    decimal commas) gives null. It never raises, unlike an ANSI cast.
    """
    t = trim_space(c)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def usable_measurement(c: Column | str) -> Column:
    """A measurement a model can use: present, finite and not negative."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x != F.lit(float("inf")))
