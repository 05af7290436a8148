"""Text rules shared by the ingest and report jobs."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\ufffd"

# Java regular expressions; the (?U) flag makes \s the Unicode White_Space class.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: str) -> str:
    """Column-name rule of the bronze layer, for one Python string.

    Remove U+FEFF, turn U+00A0 into a space, strip, lower-case and turn each
    white-space run into ``_``. Accents and punctuation stay. Idempotent.
    """
    name = name.replace("\ufeff", "").replace("\u00a0", " ").strip().lower()
    return re.sub(r"\s+", "_", name)


def normalize_name_col(c: Column | str) -> Column:
    """:func:`normalize_name` as a Spark expression over a column of names."""
    c = F.regexp_replace(_col(c), "\ufeff", "")
    c = F.regexp_replace(c, "\u00a0", " ")
    c = F.regexp_replace(c, _EDGE_SPACE, "")
    c = F.lower(c)
    return F.regexp_replace(c, _SPACE_RUN, "_")


def normalize_reason(c: Column | str) -> Column:
    """Free-text reason folded for grouping: trimmed, inner spaces collapsed, lower case.

    NULL stays NULL and an empty text stays empty; accents stay.
    """
    c = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    c = F.regexp_replace(c, _SPACE_RUN, " ")
    return F.lower(c)


def plain_label(c: Column | str) -> Column:
    """A line, vehicle or other label for comparison: upper case, without surrounding white space; NULL if nothing is left."""
    label = F.upper(F.regexp_replace(_col(c), _EDGE_SPACE, ""))
    return F.when(label != "", label)


def has_replacement_char(c: Column | str) -> Column:
    """True when the text holds U+FFFD, the mark of a wrong character encoding."""
    return F.coalesce(F.instr(_col(c), REPLACEMENT_CHAR) > 0, F.lit(False))


# A quoted field may hold separators and doubled quotes. The loops never give back what they took, so one
# pass over the line is enough however many quotes it has.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def split_outside_quotes(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited line at each ``sep`` (one character) that is not inside a quoted field.

    Returns an array of raw fields, trailing empty fields included. A field is quoted if double quotes enclose all of it;
    any other double quote is an ordinary character.
    """
    s = re.escape(sep)
    field = rf"{s}({_QUOTED}(?={s}|\z)|[^{s}]*+)"
    return F.regexp_extract_all(F.concat(F.lit(sep), _col(c)), F.lit(field), 1)


def unquote_field(c: Column | str) -> Column:
    """Drop the enclosing double quotes of a quoted field (``""`` becomes ``"``)."""
    c = _col(c)
    inner = F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(c.rlike(rf"^{_QUOTED}\z"), inner).otherwise(c)


def _accented() -> dict[str, str]:
    """Accented Latin letters (U+00C0 to U+017F) that are a plain letter and marks, with that letter."""
    found = {}
    for letter in map(chr, range(0xC0, 0x180)):
        plain = unicodedata.normalize("NFD", letter)[0]
        if plain != letter:
            found[letter] = plain
    return found


ACCENTED_LETTERS = _accented()


def without_accents(c: Column | str) -> Column:
    """The text with accented Latin letters as plain ones."""
    return F.translate(_col(c), "".join(ACCENTED_LETTERS), "".join(ACCENTED_LETTERS.values()))
