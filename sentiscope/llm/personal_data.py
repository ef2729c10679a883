"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their scores."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table

#: Country codes by the length of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _iban_pattern() -> str:
    """IBANs of the length that their country has, so that a word or number after one is not taken for a part of it."""
    def account(n: int) -> str:
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")

    kinds = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{account(n - 4)}" for n, codes in _IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{kinds})(?![A-Za-z0-9])"


def _iban_checks(found: Column) -> Column:
    """Remainder 1 by 97, with the first four characters last and letters counted from A = 10."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 34), F.left(compact, F.lit(4)))
    rest = F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), lambda r, c: F.when(
        c < "A", (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A quantifier with a second ``+`` never gives characters back, so a failing match takes time in proportion to its
    length. ``\\G`` is where the match before ended.
    """

    name: str
    pattern: str
    #: Characters without which a text has no match.
    needs: str
    confirmed: Callable[[Column], Column]
    score: float
    #: Words that raise the score by NEARBY when they stand close by.
    context: str


NEARBY = 0.3
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda found: F.lit(True), 0.7, "mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda found: found.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), 0.6, r"\bip\b|server|host|address|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda found: F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found)), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda found: F.length(_digits(found)).between(8, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), "",
         _iban_checks, 0.7, "iban|bank|account|transfer"),
)
#: The kinds that documents are first of all searched for.
BASE_KINDS = ("email", "ip", "card", "phone")

def _running(values: Column) -> Column:
    """0, then the sums of the first value, the first two and so on."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def _before(lengths: Column) -> Column:
    """The sum of the lengths before each one. Done in chunks, as an array that grows is copied each time."""
    chunk = 500
    starts = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / chunk).cast("int"))
    chunks = F.when(F.size(lengths) > 0, F.transform(starts, lambda i: F.slice(lengths, i * chunk + 1, chunk)))
    sums = _running(F.transform(chunks, lambda c: F.element_at(_running(c), -1)))
    return F.flatten(F.filter(F.zip_with(chunks, sums, lambda c, first: F.transform(
        F.slice(_running(c), 1, F.size(c)), lambda x: x + first)), lambda c: c.isNotNull()))


def _spans(kind: Kind, found: Column, between: Column, before: Column) -> Column:
    """Confirmed spans of one kind, in order, from its matches, the texts around them and the lengths before them."""
    around = F.zip_with(between, F.slice(between, 2, F.size(between)), lambda x, y: F.struct(x.alias("left"), y.alias("right")))
    places = F.zip_with(around, before, lambda x, n: F.struct(x["left"].alias("left"), x["right"].alias("right"), n.alias("n")))
    matches = F.filter(F.zip_with(found, places, lambda x, y: F.struct(x.alias("found"), y.alias("at"))),
                       lambda x: x["found"].isNotNull() & kind.confirmed(x["found"]))

    def span(x: Column) -> Column:
        start = x["at"]["n"] + F.length(x["at"]["left"])
        near = F.lower(F.concat_ws(" ", F.right(x["at"]["left"], F.lit(40)), F.left(x["at"]["right"], F.lit(20))))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(x["found"])).alias("end"),
                        (F.lit(kind.score) + F.when(near.rlike(kind.context), NEARBY).otherwise(0.0)).alias("score"))

    return F.transform(matches, span)


def personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """The documents with an array of the personal data in their whole texts: kind, start, end, score.

    E-mail addresses, IP addresses, payment cards (16 to 19 digits that pass Luhn's check), international phone
    numbers and bank accounts (IBANs of their country's length that pass the mod-97 check) are found by kind in the order of KINDS, then by
    place. Places count characters from 0, the end exclusive. Matches of a kind don't overlap; a match that a checksum
    or limit rejects is dropped. Scores run from 0.6 to 1 and are higher with a fitting word nearby. Null and empty
    texts have no spans. Every row keeps its other columns; one named like the new column gives way to it.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    if spans_column == text_column:
        raise ValueError("the spans need a column of their own")
    rows = docs.drop(spans_column).select(F.struct("*").alias("row"), text.alias("text"))
    matches = rows.select("row", *(F.when(
        F.contains("text", F.lit(k.needs)) & F.col("text").rlike(k.pattern), F.struct(
            F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias("found"),
            F.split("text", k.pattern, -1).alias("between"))).alias(k.name) for k in KINDS))
    lengths = [F.zip_with(F.col(k.name)["found"], F.col(k.name)["between"], lambda x, y: (
        F.coalesce(F.length(x), F.lit(0)) + F.length(y)).cast("long")).alias(f"{k.name}_lengths") for k in KINDS]
    measured = matches.select("*", *lengths)
    before = measured.select("row", *(k.name for k in KINDS),
                             *(_before(F.col(f"{k.name}_lengths")).alias(f"{k.name}_before") for k in KINDS))
    spans = [F.coalesce(_spans(k, F.col(k.name)["found"], F.col(k.name)["between"], F.col(f"{k.name}_before")), F.array())
             for k in KINDS]
    return before.select("row", F.concat(*spans).alias("found")).select("row.*", F.col("found").alias(spans_column))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data(corpus_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.col("spans").alias("scored_spans"))
