"""Personal data: patterns propose spans, checksums confirm them, nearby words raise their score.

Everything is a Spark SQL expression.  A text is cut at a pattern's matches;
the lengths of the pieces and of the matches give each match's place.  The
patterns never give back characters, so they take linear time on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

# Characters before a span in which a context word counts.
CONTEXT = 48


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _mod97(match: Column) -> Column:
    """The account number's check: first four characters last, letters as 10 to 35, remainder 1."""
    packed = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(packed, 5, 64), F.substring(packed, 1, 4)), "")
    step = lambda rest, c: F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
    rest = F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step)
    return F.length(packed).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A pattern, what a text with a match must contain, a check, a starting score and words that raise it."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.8, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _small_parts, 0.6, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", _card, 0.7, "card|visa|credit|debit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(8, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", "", _mod97, 0.6, "iban|account|bank|konto|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-",
         lambda m: ~m.rlike("^(000|666|9..)|-00-|-0000$"), 0.3, "ssn|social security|tax id"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """The kind's confirmed matches with their places in code points."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        near = F.lower(F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.2).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        found = piece["match"].isNotNull() & F.coalesce(kind.valid(piece["match"]), F.lit(False))
        return F.struct(
            end.alias("at"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    worth = text.contains(kind.needs) & text.rlike("@" if kind.name == "email" else "[0-9]")
    return F.when(worth, F.aggregate(pieces, start, place, lambda state: state["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``pii``: spans of personal data by kind and place, end exclusive, scored from 0 to 1.

    Kinds that a checksum or their form does not settle, such as ``ssn``, need
    a context word to reach ``least_score``.  Null and empty texts have no
    spans; an existing column ``pii`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*(_spans(whole, kind) for kind in KINDS))
    return docs.withColumn("pii", spans).withColumn("pii", F.filter("pii", lambda s: s["score"] >= least_score))
