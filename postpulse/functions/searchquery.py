"""The supported search syntax and its clauses.

A query is one or more clauses separated by spaces.  A clause is a word of
letters, digits or '_', or a parenthesised list of such words joined by
' OR '.  A post satisfies a query when every clause has a word equal to one
of the post's tokens, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WORD

CLAUSE = rf"(?:{WORD}|\({WORD}(?: OR {WORD})*\))"
SUPPORTED_QUERY = rf"\A *{CLAUSE}(?: +{CLAUSE})* *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_supported(query) -> Column:
    """True when the query uses only the supported syntax; NULL gives false."""
    return F.coalesce(_col(query).rlike(SUPPORTED_QUERY), F.lit(False))


def clauses(query) -> Column:
    """array<array<string>>: the lower-cased words of each clause."""
    parts = F.regexp_extract_all(_col(query), F.lit(r"\([^)]*\)|[^ ]+"), 0)
    return F.transform(
        parts,
        lambda p: F.transform(
            F.split(F.regexp_replace(p, r"^\(|\)$", ""), " OR "), F.lower))
