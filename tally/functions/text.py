"""String column expressions: splitting, validating, rendering, tokenizing.

Everything here builds Catalyst expressions, so the work stays inside the
JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = ".$|()[]{}^?*+\\"


def _quote(delim: str) -> str:
    """A regex matching ``delim`` literally.

    A single character is passed as itself, or escaped with one backslash
    when it is a regex metacharacter, so Java's split takes its fast path
    that does not run the regex engine.
    """
    if len(delim) == 1:
        return "\\" + delim if delim in _REGEX_META else delim
    return "\\Q" + delim + "\\E"


def split_trailing_dropped(c: Column, delim: str) -> Column:
    """Split ``c`` at every ``delim``, dropping trailing empty pieces.

    Leading and inner empty pieces are kept. An empty string gives ``[""]``
    and a string made only of delimiters gives ``[]``, as ``String.split``
    does in Java. ``delim`` is a single literal character. Null stays null.
    """
    if len(delim) != 1:
        raise ValueError("delimiter must be one character")
    stripped = F.rtrim(c, F.lit(delim))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quote(delim), -1)))


def split_all(c: Column, delim: str) -> Column:
    """Split ``c`` at every literal ``delim``, keeping every piece."""
    return F.split(c, _quote(delim), -1)


def drop_final_cr(c: Column) -> Column:
    """Remove one carriage return that ends the string."""
    return F.regexp_replace(c, "\\r\\z", "")


def is_digits(c: Column) -> Column:
    """True when ``c`` is a non-empty run of ASCII digits (no sign, no spaces)."""
    return c.rlike("^[0-9]+\\z")


def is_signed_digits(c: Column, signs: str = "+-") -> Column:
    """True when ``c`` is an optional sign from ``signs`` and ASCII digits."""
    return c.rlike("^[" + signs.replace("-", "\\-") + "]?[0-9]+\\z") if signs else is_digits(c)


def strict_int(c: Column, signs: str = "-", type_name: str = "int") -> Column:
    """``c`` as an integer of ``type_name`` when it is exactly a signed run
    of ASCII digits within range, otherwise null.

    ``try_cast`` alone would accept surrounding spaces; the pattern check
    rejects them first.
    """
    ok = is_signed_digits(c, signs) if signs else is_digits(c)
    return F.when(ok, c.try_cast(type_name))


def count_from_digits(c: Column, name: str) -> Column:
    """A run of ASCII digits as bigint; a number beyond 64 bits fails the job."""
    too_large = F.raise_error(F.concat(F.lit(f"{name} does not fit in 64 bits: "), c)).cast("bigint")
    return F.coalesce(c.try_cast("bigint"), too_large)


def render_delimited(cols: list[Column], sep: str, null_text: str = "null") -> Column:
    """Join the columns' text with ``sep``; a null is written as ``null_text``.

    Plain ``concat_ws`` would skip nulls and shift the fields.
    """
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])


def space_tokens(c: Column) -> Column:
    """Tokens of ``c`` split at every single space, keeping case.

    Leading and inner empty tokens (doubled or leading spaces) are kept,
    trailing ones dropped; tabs, CR and punctuation stay inside tokens.
    """
    return split_trailing_dropped(c, " ")


def lower_space_tokens(c: Column) -> Column:
    """As :func:`space_tokens`, after Unicode lower-casing."""
    return split_trailing_dropped(F.lower(c), " ")


def ascii_words(c: Column) -> Column:
    """Maximal runs of ASCII letters, digits and ``_`` of the lower-cased text.

    Every other character, accented and CJK letters included, separates
    words.
    """
    return F.regexp_extract_all(F.lower(c), F.lit("[a-z0-9_]+"), 0)
