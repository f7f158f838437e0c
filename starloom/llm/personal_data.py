"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is built from Spark's own string and array functions. Splitting a text
at a pattern gives the gaps between matches; with the matches' own lengths they
give each position in one pass, whatever the text's length.

Patterns start at ``\\G`` (the end of the last match) or where no character of the
same kind precedes. They find the same matches as without, but a long run of such
characters is read once, not once from each of its characters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
#: Characters per slice of a text, and items whose results are gathered at a time.
SLICE_CHARS, PART = 1_000, 250
#: Spans beyond the base rules need at least this score.
ACCEPTED = 0.5
CONTEXT_BONUS = 0.3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _mod97(value: Column) -> Column:
    """The check of international account numbers: letters count as 10 to 35, remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        F.pmod(acc * F.when(c >= "A", 100).otherwise(10) + code(c), F.lit(97))).cast("int"))
    return F.length(plain).between(15, 34) & (rest == 1)


#: Characters of an account number after its country's code and check digits, by country.
_ACCOUNT_CHARS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU"}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, codes in _ACCOUNT_CHARS.items())
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


class Rule(NamedTuple):
    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    trigger: str  # texts that don't match this have no span of the kind
    score: float
    context: str
    base: bool = True


_CARD_WORDS, _PHONE_WORDS = "(?i)card|visa|master|credit|pay", "(?i)phone|tel|call|mobile|fax"
RULES = [
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "@", 0.9, "(?i)mail|contact"),
    Rule("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), "[0-9]", 0.6, r"(?i)\bip\b|host|server|address"),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", _luhn, "[0-9]", 0.7, _CARD_WORDS),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15),
         r"\+[0-9]", 0.6, _PHONE_WORDS),
    # Numbers that run into a neighbour, which the broad rules take for one overlong number.
    Rule("card", r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", _luhn,
         "[0-9]", 0.6, _CARD_WORDS, base=False),
    Rule("phone", r"\+[0-9]{1,3}[ .-]?\([0-9]{1,4}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
         lambda v: F.length(_digits(v)).between(8, 15), r"\+[0-9]", 0.6, _PHONE_WORDS, base=False),
    Rule("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", _mod97,
         "[A-Z]{2}[0-9]{2}", 0.8, "(?i)iban|account|bank", base=False),
    Rule("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"),
         "[0-9]-[0-9]", 0.3, r"(?i)social|\bssn\b|security", base=False),
]
KINDS = list(dict.fromkeys(rule.kind for rule in RULES))
_SPAN = "struct<kind:string,start:int,end:int,score:double,base:boolean>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is read."""
    return F.transform(F.array(value), use)[0]


def _sliced(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SLICE_CHARS}}}"), F.lit(0))


def _cut(slices: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` on, without reading the text up to there."""
    first = F.floor(start / SLICE_CHARS).cast("int")
    within = start % SLICE_CHARS
    some = F.slice(slices, first + 1, F.floor((within + length) / SLICE_CHARS).cast("int") + 1)
    return F.substring(F.array_join(some, ""), within + 1, length)


def _walk(items: Column, of: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """The results of going through ``items`` with a position in the text, as an array of ``of``.

    ``step(position, item)`` gives the next position, whether there are results, and
    an array of them. Each step copies what has been gathered, so that is done in parts.
    """
    def add(acc: Column, item: Column) -> Column:
        at, some, results = step(acc["at"], item)
        return F.struct(at.alias("at"), F.when(some, F.concat(acc["found"], results))
                        .otherwise(acc["found"]).alias("found"))

    def add_part(acc: Column, items: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().cast(f"array<{of}>").alias("found"))
        return _bound(F.aggregate(items, start, add), lambda part: F.struct(
            part["at"].alias("at"), F.concat(acc["parts"], F.array(part["found"])).alias("parts")))

    def through(items: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{of}>>").alias("parts"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(PART))
        return F.aggregate(firsts, start, lambda acc, first: add_part(acc, F.slice(items, first, F.lit(PART))),
                           lambda acc: F.flatten(acc["parts"]))

    return _bound(items, through)


def _spans(text: Column, slices: Column, rule: Rule) -> Column:
    """All confirmed spans of one rule, in order; failing matches are dropped without a retry."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column, Column]:
        begin = at + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        return end, part["value"].isNotNull() & rule.valid(part["value"]), F.array(
            F.struct(begin.alias("start"), end.alias("end")))

    def described(span: Column) -> Column:
        before = F.least(span["start"], F.lit(CONTEXT_CHARS))
        nearby = F.concat_ws(" ", _cut(slices, span["start"] - before, before),
                             _cut(slices, span["end"], F.lit(CONTEXT_CHARS)))
        score = F.lit(rule.score) + F.when(nearby.rlike(rule.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(rule.kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"), F.lit(rule.base).alias("base"))

    spans = F.transform(_walk(parts, "struct<start:int,end:int>", step), described)
    if not rule.base:
        spans = F.filter(spans, lambda span: span["score"] >= ACCEPTED)
    return F.when(text.rlike(rule.trigger), spans.cast(f"array<{_SPAN}>")).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", to: str = "spans") -> DataFrame:
    """``docs`` with an array of spans: kind, start, end (exclusive, in characters), score, base.

    Sorted by kind in the order of ``KINDS``, then start. Spans of base rules are
    always given; others only once, when no base span is the same, and when
    their score with the context on both sides is high enough. NULL and empty
    texts have none. A column named like ``to`` is replaced. Time grows with the
    length of a text, not with its square.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    order = {kind: n for n, kind in enumerate(KINDS)}
    rank = lambda span: reduce(lambda rest, kind: F.when(span["kind"] == kind, order[kind]).otherwise(rest),
                               KINDS, F.lit(len(KINDS)))

    def compared(a: Column, b: Column) -> Column:
        return (F.when(rank(a) != rank(b), rank(a) - rank(b)).when(a["start"] != b["start"], a["start"] - b["start"])
                .otherwise(b["base"].cast("int") - a["base"].cast("int")))

    def is_new(spans: Column) -> Callable[[Column, Column], Column]:
        # A kind has one base rule and one other at most, so the same span stands just before.
        same = lambda a, b: (a["kind"] == b["kind"]) & (a["start"] == b["start"]) & (a["end"] == b["end"])
        return lambda span, n: span["base"] | (n == 0) | ~same(F.get(spans, F.greatest(n - 1, F.lit(0))), span)

    every = _bound(_sliced(value), lambda slices: F.concat(*[_spans(value, slices, rule) for rule in RULES]))
    spans = _bound(F.array_sort(every, compared), lambda spans: F.filter(spans, is_new(spans)))
    return docs.withColumn(to, F.when(value.rlike("[0-9@]"), spans).otherwise(F.array().cast(f"array<{_SPAN}>")))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span that ``find_personal_data`` gives replaced by its kind, as in ``[EMAIL]``.

    Of a span that overlaps an earlier one, the rest is replaced as well; one
    inside another goes with it. NULL stays NULL.
    """
    value = F.col(text)
    in_order = F.array_sort("_spans", lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    # The end of the text is a span without a kind, so that what follows the last one is kept.
    end = F.struct(F.lit(None).cast("string").alias("kind"), F.length(value).alias("start"),
                   F.length(value).alias("end"), F.lit(None).cast("double").alias("score"), F.lit(True).alias("base"))

    def masked(slices: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column, Column]:
            gap = _cut(slices, at, F.greatest(span["start"] - at, F.lit(0)))
            mask = F.coalesce(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")), F.lit(""))
            return F.greatest(at, span["end"]), span["end"] > at, F.array(gap, mask)
        return F.array_join(_walk(F.concat(in_order, F.array(end)), "string", step), "")

    return find_personal_data(docs, text, to="_spans").withColumn(
        text, F.when(F.size("_spans") > 0, _bound(_sliced(value), masked)).otherwise(value)).drop("_spans")
