"""String, date and label expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` removes: the Unicode White_Space
# characters plus the four ASCII information separators U+001C..U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A grant date is a four-digit year, a one- or two-digit month and day,
# separated by '-', with nothing around it.
GRANT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# An indexable term: a lower-case ASCII letter that starts a word, followed by
# at least two letters, digits or hyphens, ending on a word boundary.  Word
# characters are Unicode letters, digits and underscore; the text is first
# folded so that ASCII word boundaries give exactly those (see term_text).
TERM_PATTERN = r"\b[a-z][a-z0-9\-]{2,}\b"
NON_WORD_NON_ASCII = r"[^\x00-\x7F\p{L}\p{N}]"
NON_ASCII = r"[^\x00-\x7F]"

# Runs of letters and runs of non-letters, used for title-casing.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (NULL stays NULL)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_to_empty(c: str | Column) -> Column:
    """Strip whitespace and turn NULL into ''."""
    return strip_ws(F.coalesce(col_(c), F.lit("")))


def is_filled(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def parse_grant_date(c: str | Column) -> Column:
    """Lenient grant-date parse: ``yyyy-M-d`` forming a real date, else NULL.

    ``2021-3-4`` gives 2021-03-04; ``2020-02-30``, ``2021``, ``2022/03/08``,
    ``20230411``, '' and NULL give NULL.
    """
    c = col_(c)
    return F.when(c.rlike(GRANT_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``o'brien jean-luc`` gives ``O'Brien Jean-Luc``; other characters are
    kept as they are.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def as_long(c: str | Column) -> Column:
    """Read text as a whole number; anything unreadable becomes NULL."""
    return strip_ws(col_(c)).try_cast("bigint")


def patent_label(patent_id: str | Column, title: str | Column, width: int = 68) -> Column:
    """``<id>  |  <title>``, the title on one line and cut to ``width`` characters."""
    t = strip_ws(F.replace(F.coalesce(col_(title), F.lit("")), F.lit("\n"), F.lit(" ")))
    cut = F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("…"))).otherwise(t)
    return F.concat(col_(patent_id), F.lit("  |  "), cut)


def term_text(c: str | Column) -> Column:
    """Lower-case text folded for ASCII word boundaries.

    Non-ASCII characters that are not letters or digits become spaces and
    the remaining non-ASCII letters and digits become ``_``: both keep the
    word/non-word class they have in Unicode, and neither can be part of a
    term, so :data:`TERM_PATTERN` then finds exactly the Unicode-aware terms.
    Pure-ASCII texts (most of them) skip the two replacements.
    """
    t = F.lower(col_(c))
    folded = F.regexp_replace(F.regexp_replace(t, NON_WORD_NON_ASCII, " "), NON_ASCII, "_")
    return F.when(t.rlike(NON_ASCII), folded).otherwise(t)


def extract_terms(c: str | Column) -> Column:
    """Array of the indexable terms of a text, in order, repeats kept."""
    return F.regexp_extract_all(term_text(c), F.lit(TERM_PATTERN), 0)


def comparable_name(c: str | Column) -> Column:
    """A name without case and punctuation: lower-case letters and digits, single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"[^\p{L}\p{N}]+", " "))
