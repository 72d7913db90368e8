"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is a Spark expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.spans import located, matches, pieces
from motorlens.llm.texts import id_and_text

#: Score from which a match of a kind without a fixed rule counts.
KEEP_SCORE = 0.6


class Kind(NamedTuple):
    """A kind of personal data. ``always`` kinds keep every match that passes their check."""

    name: str
    pattern: str
    always: bool
    base_score: float
    words_for: str
    words_against: str = r"\b(order|invoice|version|serial|part|build|isbn)\b"


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())

# Possessive repetition and the tests of what stands before a match only save
# backtracking: the matches are the leftmost ones that do not overlap. \G lets
# a match start right where the one before it ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True, 0.8,
         r"\b(mail|e-mail|email|contact|write)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True, 0.6, r"\b(ip|host|server|address|client)\b"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", True, 0.5, r"\b(card|visa|mastercard|amex|credit|debit|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True, 0.6, r"\b(phone|tel|call|mobile|fax|cell)\b"),
    Kind("iban", rf"\b(?:{IBAN})\b", False, 0.3, r"\b(iban|account|bank|konto|compte|cuenta)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", False, 0.4,
         r"\b(ssn|social security|tax id|taxpayer)\b"),
)
FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string,score:double>>"
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.always)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """The bank account check: country and check digits go to the end, letters count from 10."""
    plain = F.regexp_replace(value, "\x20", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    step = lambda rest, sign: F.when(
        sign >= "A", (rest * 100 + F.ascii(sign) - 55) % 97
    ).otherwise((rest * 10 + F.ascii(sign) - 48) % 97)
    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), step)


def _passes(kind: str, value: Column) -> Column:
    """Whether the kind's checksum or limits hold for a match."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    if kind == "ssn":
        return ~value.rlike("^(000|666|9)|-00-|-0000$")
    return F.lit(True)


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)


def _score(kind: Kind, before: Column, after: Column) -> Column:
    near = F.lower(F.concat(before, F.lit("\x20"), after))
    checksum = 0.4 if kind.name in ("card", "iban") else 0.0
    return F.least(
        F.lit(1.0),
        F.lit(kind.base_score + checksum)
        + F.when(near.rlike(kind.words_for), 0.3).otherwise(0.0)
        - F.when(near.rlike(kind.words_against), 0.2).otherwise(0.0),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``findings``, ordered by position: rank, kind, start, end, value and score.

    Positions count code points from 0, the end excluded. Per kind, matches
    are the leftmost that do not overlap; one that fails its check is dropped
    and its text not tried again. E-mail and IP addresses, card and phone
    numbers are kept whatever their score; account and social-security
    numbers need ``KEEP_SCORE``. A NULL or empty text has no findings, and a
    repeated row is judged by itself.
    """
    texts = id_and_text(docs, id_col, text_col)
    found = texts.select("*", *(matches("text", kind.pattern).alias(kind.name) for kind in KINDS))
    found = found.select("*", *(pieces("text", kind.pattern, F.col(kind.name)).alias(f"{kind.name}_between") for kind in KINDS))

    def findings(rank: int, kind: Kind) -> Column:
        value = F.col(kind.name)
        scored = F.transform(located(value, F.col(f"{kind.name}_between")), lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), x["end"].alias("end"),
            x["value"].alias("value"), _score(kind, x["before"], x["after"]).alias("score")))
        good = F.filter(scored, lambda x: _passes(kind.name, x["value"]) & (F.lit(kind.always) | (x["score"] >= KEEP_SCORE)))
        return F.when(F.size(value) > 0, good).otherwise(F.array().cast(FINDINGS))

    return found.select("doc_id", F.sort_array(F.concat(*(findings(r, k) for r, k in enumerate(KINDS)))).alias("findings"))


def personal_data_summary(findings: DataFrame) -> DataFrame:
    """Per document the counts of the four base kinds, a hash of their spans, and all spans as text."""
    listed = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return findings.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
