"""Column derivations built only from Spark built-ins, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money remainder the rules can read: optional sign, ASCII digits with an optional fraction,
# optional exponent, or nan / inf / infinity in any case; white space around it is allowed.  A sign
# before nan means nothing and stays outside the group, as Spark reads a signed "nan" as null.
AMOUNT_NUMBER = (r"(?U)^\s*(?:[+-](?=(?i:nan)))?"
                 r"([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))\s*$")

# Fixed decision texts of the decision job.
EMPTY_INPUT = ("Error", "Empty input")
INVALID_SHAPE = ("Error", "Invalid input format - expected JSON object or array")
MALFORMED = ("Error", "Unexpected error: malformed JSON")
NO_MATCH = ("None", "No matching rules found")


def parse_amount(text: Column | str) -> Column:
    """Read money text the way the rules do: drop the first character, read the rest as a number.

    ``'$-99.00'`` gives -99 and ``'134.09'`` gives 34.09; ``'$1,200.00'``, ``'-$5.00'`` and empty
    text give null.  NaN and infinities come through as doubles.
    """
    c = F.col(text) if isinstance(text, str) else text
    rest = F.substring(c, 2, 1 << 30)
    # Other text gives an empty group, which is no number.
    return F.regexp_extract(rest, AMOUNT_NUMBER, 1).try_cast("double")


def readable(value: Column) -> Column:
    """True when a parsed number is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def profile_key(user: Column) -> Column:
    """``'User'`` followed by a decoded ``User`` field: digits of an integer or the exact text of a
    string; null for any other kind or a missing field."""
    return F.when(user.kind.isin("integer", "string"), F.concat(F.lit("User"), user.txt))


def format_decision(tag: Column | str, message: Column | str) -> Column:
    """The decision line ``'<tag>, <message>'``, nothing trimmed or escaped."""
    t = F.col(tag) if isinstance(tag, str) else tag
    m = F.col(message) if isinstance(message, str) else message
    return F.concat(t, F.lit(", "), m)


def route_key(line: Column | str) -> Column:
    """Text before the first comma of a decision line, with white space removed at both ends."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.substring_index(c, ",", 1), r"(?U)^\s+|\s+$", "")
