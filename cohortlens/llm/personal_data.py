"""Personal data in texts: where it is, of what kind, and how sure that is.

A regular expression proposes spans of each kind.  What the kind demands (number
of digits, a Luhn or mod-97 checksum) confirms or drops them.  Each kind has a
score of its own, and words close by that speak of it raise the score; kinds
that look like other numbers only count next to such words.  All of it is built
from Spark column functions.

Matches are found without backtracking into earlier text: a quantifier followed
by ``+`` never gives back what it took, and where a run of characters can't match
from its start, it isn't tried from its middle.  So the time grows with the
length of a text, not with its square.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which words count as close by.
CONTEXT_CHARS = 40
#: What a word close by adds to a span's score.
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.5


#: What a span must meet, as SQL over ``span``.
TEN_TO_FIFTEEN_DIGITS = "length(regexp_replace(span, '[^0-9]', '')) between 10 and 15"
EIGHT_TO_TWELVE_DIGITS = "length(regexp_replace(span, '[^0-9]', '')) between 8 and 12"
#: Four numbers of at most 255, with or without leading zeros.
BYTES = r"span rlike r'^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$'"
#: 14 to 19 digits; every second one from the right is doubled, less 9 beyond 9, and the sum ends in 0.
LUHN = """exists(array(regexp_replace(span, '[^0-9]', '')), digits -> length(digits) between 14 and 19 and aggregate(
    sequence(1, length(digits)), 0, (total, i) -> total + int(substr(
        if(i % 2 = 1, '0123456789', '0246813579'), int(substr(digits, -i, 1)) + 1, 1))) % 10 = 0)"""
#: The first four characters go to the end and letters count from 10 (A) to 35 (Z); that number leaves 1 when divided by 97.
MOD_97 = """exists(array(replace(span, ' ')), plain -> length(plain) between 15 and 34 and aggregate(
    sequence(1, length(plain)), 0, (left, i) -> aggregate(
        array(instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', substr(plain, (i + 3) % length(plain) + 1, 1)) - 1), left,
        (rest, value) -> (rest * if(value > 9, 100, 10) + value) % 97)) = 1)"""


@dataclass(frozen=True)
class Kind:
    """What to look for.  ``holds`` is a character that every match has, if any."""

    name: str
    pattern: str
    confirmed: str
    score: float
    words: str
    holds: str = ""


#: In order of precedence for spans that start together.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, "mail|contact|address|adresse|correo|kontakt", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", BYTES, 0.6, "ip|host|server|login|address", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", LUHN, 0.6, "card|credit|visa|karte|carte|tarjeta|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", TEN_TO_FIFTEEN_DIGITS, 0.6, "phone|call|tel|mobile|fax|telefon|móvil", "+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+\b", MOD_97, 0.9,
         "iban|account|bank|konto|compte|cuenta"),
    Kind("social_security", r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", "true", 0.3,
         "ssn|social security|tax id"),
    Kind("local_phone", r"(?<![+0-9(.-])(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}\b(?![.-]?[0-9])",
         EIGHT_TO_TWELVE_DIGITS, 0.3, "phone|call|tel|mobile|fax|telefon|móvil"),
)


def running_sum(values: str) -> str:
    """SQL for the sums of an array's first 1, 2, 3, ... integers, in passes that
    each double the number of values summed."""
    return f"""aggregate(filter(sequence(0, 30), power -> shiftleft(1, power) < size({values})), {values},
        (sums, power) -> transform(sums, (x, i) -> x + coalesce(get(sums, i - shiftleft(1, power)), 0)))"""


def _spans(kind: Kind, order: int) -> str:
    """SQL for the confirmed spans of one kind, from its matches, the texts between
    them and their ends."""
    near = f"concat(right(get(between{order}, i), {CONTEXT_CHARS}), ' ', left(get(between{order}, i + 1), {CONTEXT_CHARS}))"
    score = f"least(1D, {kind.score}D + if({near} rlike r'(?i)(?<!\\p{{L}})(?:{kind.words})', {CONTEXT_SCORE}D, 0D))"
    found = f"""transform(found{order}, (span, i) -> struct(get(ends{order}, i) - length(span) as start, {order} as order, get(ends{order}, i) as end,
        '{kind.name}' as kind, {score} as score, span as text))"""
    return f"""if(size(found{order}) > 0, filter({found}, s -> s.score >= {LEAST_SCORE} and exists(array(s.text), span -> {kind.confirmed})),
        cast(array() as array<struct<start int, order int, end int, kind string, score double, text string>>))"""


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: Sequence[Kind] = KINDS,
                       out_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array of the spans found in each whole text, by start.

    A span has ``start`` and ``end`` in characters (the end is behind the span),
    ``kind``, ``score`` from 0 to 1 and its ``text``; ``order`` is the kind's
    place in ``kinds``.  Within a kind spans don't overlap.  A null or
    empty text has none.  All rows and other columns stay; a column of this name is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for i, kind in enumerate(kinds):
        found = f"if(contains(text, '{kind.holds}'), regexp_extract_all(text, r'{kind.pattern}', 0), null)"
        rows = (rows.select("*", F.expr(found).alias(f"found{i}"))
                .select("*", F.expr(f"if(size(found{i}) > 0, split(text, r'{kind.pattern}', -1), null)").alias(f"between{i}"))
                .select("*", F.expr(f"zip_with(found{i}, slice(between{i}, 1, size(found{i})), (a, b) -> length(a) + length(b))").alias(f"sizes{i}"))
                .select("*", F.expr(running_sum(f"sizes{i}")).alias(f"ends{i}")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != out_col]
    return rows.select(*kept, F.expr(f"sort_array(concat({', '.join(_spans(kind, i) for i, kind in enumerate(kinds))}))").alias(out_col))


def spans_text(spans: str) -> str:
    """SQL for spans as ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
