"""Text expressions: mention removal, trimming, tokens, tags and link hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 Unicode White_Space characters: U+0009-000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A mention: '@' followed by the longest run of ASCII letters, digits and '_'.
MENTION = r"@([A-Za-z0-9_]+)"

# A word token: a maximal run of Unicode letters, digits and '_'.
WORD = r"[\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(text) -> Column:
    """Delete every mention; a lone '@' and non-ASCII letters after it stay."""
    return F.regexp_replace(_col(text), F.lit(MENTION), F.lit(""))


def trim_white_space(text) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def clean_text(text) -> Column:
    """The master cleaning of a post text: mentions removed, ends trimmed."""
    return trim_white_space(strip_mentions(text))


def code_points(text) -> Column:
    """Length in Unicode code points, as BIGINT."""
    return F.length(_col(text)).cast("long")


def mentions(text) -> Column:
    """The handles mentioned in a text, lower-cased and without '@'."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(MENTION), 1), F.lower)


def word_tokens(text) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(WORD), 0), F.lower)


def is_blank(text) -> Column:
    """True for NULL or text made only of Unicode white space."""
    return _col(text).isNull() | (F.length(trim_white_space(text)) == 0)


def list_text_elements(list_text) -> Column:
    """Elements of a Python-style list text such as "['#a', '#b']"."""
    return F.regexp_extract_all(_col(list_text), F.lit(r"'([^']*)'"), 1)


def hashtag_tag(element) -> Column:
    """A hashtag element as a tag: trimmed, one leading '#' removed, lower-cased."""
    return F.lower(F.regexp_replace(trim_white_space(element), F.lit("^#"), F.lit("")))


def tags_of(elements) -> Column:
    """Non-empty distinct tags of an array of hashtag elements."""
    tags = F.transform(_col(elements), hashtag_tag)
    return F.array_distinct(F.filter(tags, lambda t: F.length(t) > 0))


def link_host(url) -> Column:
    """Host of a link: after '://' up to '/', '?', '#' or ':'; lower-cased, one
    leading 'www.' removed; NULL when the link has no '://'."""
    u = _col(url)
    host = F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1))
    host = F.regexp_replace(host, F.lit(r"^www\."), F.lit(""))
    return F.when(F.instr(u, "://") > 0, host)
