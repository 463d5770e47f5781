"""Text expressions: Unicode trimming, status normalisation, address tests.

All of them are built-in column expressions, so they run inside whole-stage
code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose case folding isn't their lower case, with their folding
# ('ß': 'ss', final 'ς': 'σ').
_FOLDED = {c: c.casefold() for c in map(chr, range(0x80, 0x20000)) if c.casefold() != c.lower()}

# Leading or trailing Unicode white space, plus the four ASCII separator
# controls that Python's str.strip() also removes.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Address values that mean "no address" in the tracker and the directory.
INVALID_ADDRESS_TEXTS = ("", "0", "0.0")

# Text written where a request's status set matches no rule.
NO_RULE = "❌ No matching rule"

# Token a null line status contributes to its request's status set.
NULL_STATUS_TOKEN = "nan"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Texts that begin and end with a visible ASCII character, as most do, are told by
    these two characters, which is much quicker than a regular expression.
    """
    c = col_(c)
    bare = F.ascii(c).between(0x21, 0x7E) & F.ascii(F.substring(c, -1, 1)).between(0x21, 0x7E)
    return F.when(bare, c).otherwise(F.regexp_replace(c, _EDGE_WS, ""))


def norm(c: str | Column) -> Column:
    """Trim Unicode white space, then apply full Unicode case folding (``ß`` becomes ``ss``)."""
    return casefold(strip_ws(c))


def casefold(c: Column) -> Column:
    """Full Unicode case folding.

    Most texts are only put in lower case. A text with a character that folds
    otherwise, or with a capital sigma, is folded one character at a time. Such
    characters are beyond ASCII, which is quicker to test for.
    """
    special = f"[Σ{''.join(_FOLDED)}]"
    table = F.from_json(F.lit(json.dumps(_FOLDED)), "map<string,string>")
    characters = F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))
    folded = F.transform(characters, lambda x: F.coalesce(F.try_element_at(table, x), F.lower(x)))
    return F.when(c.rlike(r"[^\x00-\x7F]") & c.rlike(special), F.array_join(folded, "")).otherwise(F.lower(c))


def status_token(c: str | Column) -> Column:
    """A line status as a member of its request's status set."""
    return F.coalesce(norm(c), F.lit(NULL_STATUS_TOKEN))


def canonical_set(arr: Column) -> Column:
    """Drop nulls, normalise, deduplicate and sort an array of statuses."""
    return F.array_sort(F.array_distinct(F.transform(F.array_compact(arr), norm)))


def has_phrase(c: str | Column, phrase: str) -> Column:
    """Lower-cased literal substring test; false when the text is null."""
    return F.coalesce(F.lower(col_(c)).contains(phrase), F.lit(False))


def valid_address(c: str | Column) -> Column:
    """True for a usable mail address: not null, and not '', '0' or '0.0' once trimmed."""
    c = col_(c)
    return F.coalesce(c.isNotNull() & ~strip_ws(c).isin(*INVALID_ADDRESS_TEXTS), F.lit(False))


def safe_name(c: str | Column) -> Column:
    """File-name safe text: space, slash and backslash become underscores."""
    return F.translate(col_(c), " /\\", "___")


def html_escape(c: str | Column) -> Column:
    """Escape the characters that are markup in HTML text and attributes."""
    c = col_(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def display_cell(c: str | Column) -> Column:
    """Cell text for a message table: trimmed text, or '-' when null."""
    return F.coalesce(strip_ws(col_(c).cast("string")), F.lit("-"))


def first_nn(c: str | Column, order: str | Column = "row_ord") -> Column:
    """The first non-null value of ``c`` in ``order``: an aggregate.

    Each column is taken independently of the others, so one result can mix
    rows. See ``first_where``.
    """
    c = col_(c)
    return first_where(c, c.isNotNull(), order)


def first_where(value: str | Column, present: Column, order: str | Column = "row_ord") -> Column:
    """``value`` of the first row (in ``order``) where ``present`` holds: an aggregate.

    Rows where ``present`` is false rank after all others, so the minimum of
    (absent, position, value) is the wanted row, or a null value when no row
    qualifies. Comparing one struct is cheaper than ``min_by``.
    """
    absent = F.when(present, F.lit(0)).otherwise(F.lit(1))
    return F.min(F.struct(absent.alias("a"), col_(order).alias("o"),
                          F.when(present, col_(value)).alias("v")))["v"]
