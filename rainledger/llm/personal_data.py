"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Everything here is a column expression, so texts stay inside Spark's JVM. Long runs of characters
cost linear time: patterns are possessive, and a match starts only where its first run does.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of personal data. ``hint`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


# A match starts at the first character of its run, or where the match before it ended.
_EMAIL_RUN = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_DIGIT_RUN = r"(?:\G|(?<![0-9]))"

# Matches of these kinds count whenever their check passes.
BASE_KINDS = [
    Kind("email", _EMAIL_RUN + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         "mail|contact|write|reply"),
    Kind("ip", _DIGIT_RUN + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, "ip|address|server|host|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.7, "card|visa|credit|pay|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
]
# Matches of these kinds count if their score, raised by context, reaches ``LEAST_SCORE``.
MORE_KINDS = [
    # Only the first four characters are matched. The group looks ahead over all that can belong to the
    # number and one character more; ``_account`` finds where in it the number ends.
    Kind("iban", r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?s:.)?))[A-Z0-9]{4}", "", 0.7,
         "iban|bank|account|transfer"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social|security|id"),
]
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.25
CONTEXT_CHARS = 40

# Characters of an account number by country (ISO 13616).
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LEAST_IBAN, MOST_IBAN = 15, 34


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the ISO 7064 check (remainder 1)."""
    moved = F.concat(F.substring(account, 5, 34), F.substring(account, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _account(ahead: Column) -> Column:
    """The account number that ``ahead`` starts with, blanks included, or null.

    It ends with a word, has its country's length and passes its check. For a country that
    ``IBAN_LENGTHS`` lacks, the longest such start counts.
    """
    lengths = F.create_map(*(F.lit(x) for pair in IBAN_LENGTHS.items() for x in pair))
    wanted = F.try_element_at(lengths, F.substring(ahead, 1, 2))
    ends = F.filter(F.sequence(F.lit(LEAST_IBAN), F.greatest(F.length(ahead), F.lit(LEAST_IBAN))),
                    lambda end: F.substring(ahead, end, F.lit(2)).rlike(r"^[A-Z0-9]\b"))

    def fits(start: Column) -> Column:
        account = F.regexp_replace(start, " ", "")
        right = F.length(account).between(F.coalesce(wanted, F.lit(LEAST_IBAN)), F.coalesce(wanted, F.lit(MOST_IBAN)))
        return F.when(right, mod97(account)).otherwise(False)

    return F.try_element_at(F.filter(F.transform(ends, lambda end: F.substring(ahead, F.lit(1), end)), fits), F.lit(-1))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed matches of one kind: start, rank, end, kind, score; start and end count characters."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = matches
    if kind.name == "iban":
        values = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)), _account)
    # The text between matches gives their places: one more piece than there are matches.
    steps = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"),
                     F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def step(done: Column, now: Column) -> Column:
        start = done["at"] + F.length(now["gap"])
        end = start + F.length(now["value"])
        span = F.struct(start.alias("start"), end.alias("end"), now["value"].alias("match"))
        # A value may reach over later matches, which then don't count.
        counts = _confirmed(now["value"]) & (start >= done["free"])
        return F.struct((start + F.coalesce(F.length(now["match"]), F.lit(0))).alias("at"),
                        F.when(counts, end).otherwise(done["free"]).alias("free"),
                        F.when(counts, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    def _confirmed(match: Column) -> Column:
        return match.isNotNull() & _valid(kind.name, match)

    def scored(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.concat_ws(" ", F.substring(text, start + 1, span["start"] - start),
                           F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
        bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"))

    found = F.transform(F.aggregate(steps, first, step, lambda done: done["found"]), scored)
    if kind in MORE_KINDS:
        found = F.filter(found, lambda span: span["score"] >= LEAST_SCORE)
    worth = F.contains(text, F.lit(kind.hint)) & text.rlike(kind.pattern)
    return F.when(worth, found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: every span of personal data in its whole ``text``.

    A span has start and end (characters, end exclusive), kind and score; spans are sorted by start,
    then in the order of ``BASE_KINDS`` and ``MORE_KINDS``. Within a kind they do not overlap. A
    null or empty text has none. A column ``spans`` of the input is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = [_spans(text, rank, kind) for rank, kind in enumerate([*BASE_KINDS, *MORE_KINDS])]
    return docs.withColumn("spans", F.array_sort(F.concat(*kinds)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the
    first names the place of all."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        fresh = F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                                                F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["parts"]).alias("parts"))

    joined = F.aggregate(spans, empty, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kinds(spans: Column) -> list[Column]:
    """One column n_<kind> for each of the base kinds."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind.name) for kind in BASE_KINDS]


def base_spans(spans: Column) -> Column:
    """The spans of the base kinds alone."""
    return F.filter(spans, lambda s: reduce(lambda a, b: a | b, [s["kind"] == k.name for k in BASE_KINDS]))
