"""Personal data: patterns propose spans, checksums confirm them, context adjusts their score.

Everything runs on Spark's built-in functions. E-mail and IP addresses, card and phone
numbers are always reported once they pass their checks. Account numbers (IBAN) and
social security numbers are reported if their score, which nearby words raise, reaches
a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm.spans import matches, merged

BASE_KINDS = ("email", "ip", "card", "phone")
# Possessive forms of the plain patterns: the same matches in linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Countries by the length of their IBANs, those with accounts in use but not yet registered included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# The whole number is group 1. Only its first four characters are taken, so a number that
# starts within a mere look-alike is found too.
IBAN = r"\b(?=((?:" + "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()) + r")\b))[A-Z]{2}[0-9]{2}"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Score of a confirmed span by kind, before its context is read.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
# Words that, within WINDOW characters of a span, make its kind more likely.
CONTEXT = {
    "email": "mail|contact|write", "ip": "address|server|host|login", "card": "card|visa|credit|payment|karte|tarjeta|carte",
    "phone": "phone|call|tel|mobile|fax|telefon|teléfono", "iban": "iban|account|bank|konto|cuenta|compte",
    "ssn": "ssn|social security|tax|insured",
}
CONTEXT_BONUS = 0.3
WINDOW = 40
THRESHOLD = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check; holds for the empty string."""
    place = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.coalesce(
        F.try_element_at(F.when(i % 2 == 0, F.lit([0, 1, 2, 3, 4, 5, 6, 7, 8, 9]))
                         .otherwise(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.try_cast("int") + 1), F.lit(0)))
    return F.aggregate(place, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN's check digits fit: moved to the end, letters as 10 to 35, remainder 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def add(rest: Column, ch: Column) -> Column:
        code = F.ascii(ch)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def parts_at_most_255(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda p: F.coalesce(
        F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("decimal(38,0)") <= 255, F.lit(False)))


def _keep(spans: Column, test) -> Column:
    return F.filter(spans, lambda s: test(s["value"]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with an array column `pii` of (start, rank, end, kind, value, score).

    Positions count code points, end exclusive. Null texts count as empty and have no
    spans. A column named pii is replaced; all others are carried along.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_digits = lambda v: F.char_length(digits(v))
    found = merged({
        "email": matches(text, EMAIL, text.contains("@")),
        "ip": _keep(matches(text, IP, text.rlike(r"[0-9]\.[0-9]")), parts_at_most_255),
        "card": _keep(matches(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")),
                      lambda v: n_digits(v).between(12, 19) & luhn_valid(digits(v))),
        "phone": _keep(matches(text, PHONE, text.contains("+")), lambda v: n_digits(v).between(9, 15)),
        "iban": _keep(matches(text, IBAN, text.rlike(r"\b[A-Z]{2}[0-9]{2}"), taken=4), mod97_valid),
        "ssn": matches(text, SSN, text.rlike(r"[0-9]-[0-9]{2}-[0-9]")),
    })

    def scored(s: Column) -> Column:
        begin = F.greatest(s["start"] - WINDOW, F.lit(0))
        near = F.lower(F.concat_ws(" ", F.substring(text, begin + 1, s["start"] - begin),
                                   F.substring(text, s["end"] + 1, F.lit(WINDOW))))
        score = F.coalesce(*[F.when(s["kind"] == kind, F.lit(BASE_SCORE[kind]) + F.when(
            near.rlike(words), CONTEXT_BONUS).otherwise(0.0)) for kind, words in CONTEXT.items()])
        return F.struct(s["start"], s["rank"], s["end"], s["kind"], s["value"],
                        F.least(score, F.lit(1.0)).alias("score"))

    return docs.withColumn("pii", F.filter(F.transform(found, scored), lambda s: s["kind"].isin(*BASE_KINDS)
                                           | (s["score"] >= THRESHOLD)))
