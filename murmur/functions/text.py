"""Message text cleaning.

Chat markup is removed in a fixed order, because later steps see the output
of earlier ones:

1. no-break space (U+00A0) becomes a space and bullet (U+2022) becomes ``-``;
2. each pair of newlines becomes one newline, in one left-to-right pass,
   so three newlines end up as two;
3. ASCII apostrophes and backticks are deleted (curly quotes stay);
4. every remaining newline becomes a space;
5. user mentions ``<@...>`` are deleted, then labelled links
   ``<http...|...>`` (label included), then bare links ``<http...>``;
   all matches are the shortest possible and may span any character,
   carriage returns included;
6. Unicode white space is trimmed from both ends; inner runs stay.

Null text stays null.  Channel links, ``<!here>``, mail links, HTML entities
and ``:emoji:`` codes are left alone.  Note that the labelled-link pattern may
start at a bare link and run on to a later labelled one, removing the prose
between them; cleaned texts from earlier loads depend on this, so it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() holds (all lie below U+3001).
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Markup patterns, in the order they are removed.  (?s) lets '.' match line breaks.
MENTION_PATTERN = r"(?s)<@.+?>"
LABELLED_LINK_PATTERN = r"(?s)<http.+?\|.+?>"
BARE_LINK_PATTERN = r"(?s)<http.+?>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_characters(c: Column | str) -> Column:
    """Steps 1-4: special spaces and bullets, newline pairs, quotes, newlines."""
    c = F.translate(_col(c), "\u00a0\u2022", " -")
    c = F.replace(c, F.lit("\n\n"), F.lit("\n"))
    c = F.translate(c, "'`", "")
    return F.translate(c, "\n", " ")


def strip_mentions(c: Column | str) -> Column:
    """Delete ``<@...>`` user mentions."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_links(c: Column | str) -> Column:
    """Delete labelled links with their label, then bare links."""
    c = F.regexp_replace(_col(c), LABELLED_LINK_PATTERN, "")
    return F.regexp_replace(c, BARE_LINK_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """The full cleaning of a message body, ending with a Unicode trim."""
    c = strip_links(strip_mentions(normalize_characters(c)))
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))
