"""Personal data in texts: patterns, checksums and nearby words.

For each kind a regular expression proposes spans, a validator confirms them,
and words close by that name the kind raise the score.  A kind whose pattern
alone proves little starts below the threshold and needs such a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import whole_text

CONTEXT_CHARS = 40
THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
BLOCK = 128


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _card(span: Column) -> Column:
    return F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span))


def _ip(span: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return span.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone(span: Column) -> Column:
    return F.length(_digits(span)).between(9, 15)


# Characters of an IBAN by country, without spaces.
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
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The country sets the length, so that a match never takes in words that follow.
IBAN = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())


def _iban(span: Column) -> Column:
    """Country code and check digits go to the end, letters become 10 to 35, and the number is 1 modulo 97."""
    plain = F.regexp_replace(span, " ", "")
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """``score`` is that of a confirmed span without a context word near it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Possessive repeats keep the matcher from going back, and so from running out of stack on long runs.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        0.7,
        "e-?mail|mail|contact|courriel|correo",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.6, r"\bip\b|address|host|server|client"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.7, "card|visa|master|amex|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone, 0.6, "phone|tel|call|mobile|fax|handy|anruf"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", _iban, 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda span: F.lit(True), 0.3, r"\bssn\b|social security"),
)


def running_totals(numbers: Column) -> Column:
    """Sum of each element and all before it; blocks keep the work near linear."""

    def within(values: Column, start: Column) -> Column:
        totals = F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(totals, F.lit(2), F.size(values))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")), lambda b: F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
    return F.flatten(F.zip_with(blocks, within(sums, F.lit(0)), lambda block, end: within(block, end - F.aggregate(block, F.lit(0), lambda total, x: total + x))))


def _spans(kind: Kind, hits: Column, gaps: Column) -> Column:
    """Confirmed spans, from the matches and the texts between them."""
    steps = F.transform(hits, lambda hit, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(hits, i - 1))).otherwise(0))

    def span(start: Column, i: Column) -> Column:
        hit = F.get(hits, i)
        return F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("text"))

    return F.filter(F.transform(running_totals(steps), span), lambda s: kind.confirm(s["text"]))


def _scored(kind: Kind, spans: Column, blocks: Column) -> Column:
    """Spans that reach the threshold; ``blocks`` is the whole text in pieces of ``BLOCK``, so that no context needs a walk from its start."""

    def block(i: Column) -> Column:
        return F.coalesce(F.get(blocks, i), F.lit(""))

    def score(s: Column) -> Column:
        first, last = (F.floor(s[place] / BLOCK).cast("int") for place in ("start", "end"))
        before = F.concat(block(first - 1), F.left(block(first), s["start"] - first * BLOCK))
        after = F.concat(F.substring(block(last), s["end"] - last * BLOCK + 1, F.lit(BLOCK)), block(last + 1))
        near = F.concat(F.right(before, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(after, F.lit(CONTEXT_CHARS)))
        bonus = F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], s["text"], F.round(F.lit(kind.score) + bonus, 2).alias("score"))

    return F.filter(F.transform(spans, score), lambda s: s["score"] >= THRESHOLD)


SPANS_TYPE = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``(id, spans)`` for every row; spans have kind, start, end, text and score.

    Places count code points, ends are exclusive.  Spans come by kind in the
    order of ``kinds``, then by start; kinds may overlap.  Null and empty texts
    have no spans.
    """
    text = whole_text(docs, text_column)
    rows = docs.select(docs[id_column].alias("id"), text.alias("text"))
    rows = rows.select("id", "text", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"{k.name}_hits") for k in kinds])
    rows = rows.select(
        "id",
        "text",
        *[f"{k.name}_hits" for k in kinds],
        *[F.when(F.size(f"{k.name}_hits") > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_gaps") for k in kinds],
    )
    found = [F.when(F.size(f"{k.name}_hits") > 0, _spans(k, F.col(f"{k.name}_hits"), F.col(f"{k.name}_gaps"))).alias(k.name) for k in kinds]
    rows = rows.select("id", "text", *found)
    some = reduce(Column.__or__, [F.coalesce(F.size(k.name) > 0, F.lit(False)) for k in kinds])
    blocks = F.when(some, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    rows = rows.select("id", *[k.name for k in kinds], blocks.alias("blocks"))
    none = F.array().cast(SPANS_TYPE)
    scored = [F.when(F.size(k.name) > 0, _scored(k, F.col(k.name), F.col("blocks"))).otherwise(none) for k in kinds]
    return rows.select("id", F.concat(*scored).cast(SPANS_TYPE).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
