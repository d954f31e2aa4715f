"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is a column expression. Patterns use possessive repeats and fixed starts, so that they
take linear time and no recursion on long runs of digits or letters; they match what the plain
forms in the comments do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans of kinds that aren't certain by their form alone count from this score on.
LEAST_SCORE = 0.5
#: Context words are looked for in so many characters on each side of a span.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

_LOCAL = "[A-Za-z0-9._%+-]"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces passes its check: the number it spells leaves 1 by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    places = F.sequence(F.lit(1), F.length(moved))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(places, F.lit(0), add) == 1


def _count(text: Column, least: int, most: int) -> Column:
    return F.length(_digits(text)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that a text with a match passes.

    With ``step``, ``pattern`` looks ahead at a match, its group 1, but takes only so many characters,
    so that a match that proves invalid hides none that starts within it.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...] = field(default=())
    step: int = 0


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Characters of an IBAN, without spaces, by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban() -> str:
    """Accounts of their country's length; of any length up to the end of a word for other countries."""
    rest = r"[0-9]{2}(?:\x20?[A-Z0-9])"
    known = [f"(?:{names.replace(' ', '|')}){rest}{{{n - 4}}}" for n, names in IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}{rest}{{11,30}}"
    return f"(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


#: In the order in which spans are listed.
KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda text: F.lit(True),
        0.9,
        ("mail", "contact", "kontakt", "correo", "courriel"),
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each part at most 255
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        lambda text: text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        0.6,
        ("ip", "host", "server", "address", "adresse"),
    ),
    # [0-9]([\x20-]?[0-9])+, 13 to 19 digits that pass the Luhn check (fewer need no look)
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
        lambda text: F.when(_count(text, 13, 19), luhn(_digits(text))).otherwise(False),
        0.7,
        ("card", "visa", "credit", "karte", "tarjeta", "carte"),
    ),
    # \+[0-9][\x20().0-9-]+[0-9], 9 to 15 digits
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda text: _count(text, 9, 15),
        0.7,
        ("phone", "call", "tel", "mobil"),
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=({_iban()}))[A-Z]{{2}}",
        "[A-Z]{2}[0-9]{2}[ A-Z0-9]{11}",
        lambda text: mod97(F.replace(text, F.lit(" "), F.lit(""))),
        0.8,
        ("iban", "account", "konto", "cuenta", "compte"),
        step=2,
    ),
    # Without a checksum, a social security number needs its context.
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda text: F.lit(True),
        0.3,
        ("ssn", "social", "security"),
    ),
)


def _matches(text: Column, kind: Kind) -> Column:
    """All matches with their places: what lies between them gives the distances."""
    pattern = F.lit(kind.pattern)
    both = F.arrays_zip(
        F.transform(F.split(text, kind.pattern), lambda gap: F.length(gap)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(1 if kind.step else 0)).alias("match"),
    )
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(state: Column, item: Column) -> Column:
        first = state["end"] + item["gap"]
        last = first + F.length(item["match"])
        span = F.struct(first.alias("start"), last.alias("end"), item["match"].alias("match"))
        passed = first + kind.step if kind.step else last
        return F.struct(passed.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matched = F.filter(both, lambda item: item["match"].isNotNull())
    return F.aggregate(matched, start, add, lambda state: state["spans"])


def spans_of(text: Column, kind: Kind) -> Column:
    """array<struct<kind, start, end, score>> of a kind's confirmed spans, in code points, end exclusive."""
    words = "(?i)(?:" + "|".join(kind.context) + ")"

    def scored(span: Column) -> Column:
        from_ = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, from_ + 1, span["start"] - from_)
        after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
        near = before.rlike(words) | after.rlike(words)
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"], span["end"], F.least(score, F.lit(1.0)).alias("score"))

    confirmed = F.filter(_matches(text, kind), lambda span: kind.valid(span["match"]))
    found = F.filter(F.transform(confirmed, scored), lambda span: span["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), found).otherwise(F.array())


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``spans``: array<struct<kind, start, end, score>>, by kind and place.

    Null and empty texts have none. Spans may overlap. A column that is named
    ``spans`` already is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("spans", F.concat(*(spans_of(text, kind) for kind in KINDS)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the first one names the place and both go. Null texts stay null. Other
    columns come back as they are, whatever their names.
    """
    rows = personal_data(docs.select("text", F.struct("*").alias("row")))
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        new = F.when(apart, F.concat(state["text"], kept, mark)).otherwise(state["text"])
        return F.struct(new.alias("text"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(by_place, begin, replace, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
