"""Secrets: known patterns, and tokens that a battery of tests can't tell from random.

Everything runs on Spark's built-in functions. Assignments to names such as `password`,
access keys and long hex strings are always reported. Any other long token that mixes
letters and digits is judged by its symbols: their alphabet (hex, base 32 or base 64) is
inferred, then four tests look for structure: chi-squared tests of how evenly single symbols
and kinds of symbols (capitals, small letters, others) are used, a runs test and a test of
serial correlation. Fisher's method joins their p-values. Ordinary identifiers fail the
battery; random keys don't.

Short tokens give weak tests and long ones strong tests, so the limit is set within each class
of length, such that few of the reported tokens are ordinary ones (see `report_limits`).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.llm.common import saved
from pointcount.llm.spans import matches, merged

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}"

UPPER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings from the narrowest alphabet to the widest: what a token's symbols must match, and their order.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[A-Za-z0-9+/]+$", UPPER + UPPER.lower() + DIGITS + "+/"),
    ("^.*$", UPPER + UPPER.lower() + DIGITS + "-_+/"),
)
# Largest share of ordinary tokens among the reported ones, and the p-value below which no token is reported.
FALSE_REPORTS = 0.1
LEAST_P = 0.01
# p-values are pooled in steps of a twentieth of a power of ten.
STEPS = 20


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by a logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(300.0)), F.lit(-300.0))))


def randomness(token: Column) -> Column:
    """Joint p-value of the tests for one token; small values mean it has structure."""
    body = F.rtrim(token, F.lit("="))
    n = F.char_length(body).cast("double")

    def battery(alphabet: str) -> Column:
        size = float(len(alphabet))
        counts = F.transform(F.lit(list(alphabet)), lambda c: n - F.char_length(F.replace(body, c, F.lit(""))))
        chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * size / n - n
        # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
        spread = 2 / (9 * (size - 1))
        uniform = _upper_tail((F.cbrt(F.greatest(chi, F.lit(0.0)) / (size - 1)) - (1 - spread)) / math.sqrt(spread))

        kinds = [(shape, sum(map(kind, alphabet)) / size) for shape, kind in (
            ("[^A-Z]", str.isupper), ("[^a-z]", str.islower), ("[A-Za-z]", lambda c: not c.isalpha()))]
        kinds = [(F.char_length(F.regexp_replace(body, shape, "")), share) for shape, share in kinds if share]
        uneven = sum(used * used / (n * share) for used, share in kinds) - n
        # Chi-squared with two degrees of freedom, or with one.
        mixed = F.exp(-uneven / 2) if len(kinds) == 3 else 2 * _upper_tail(F.sqrt(F.greatest(uneven, F.lit(0.0))))

        x = F.transform(F.filter(F.split(body, ""), lambda c: c != ""),
                        lambda c: F.instr(F.lit(alphabet), c) - 1 - (size - 1) / 2)
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        # Changes between the alphabet's halves; random symbols change half the time.
        turns = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] * p["b"] < 0).cast("double"))
        runs = 2 * _upper_tail(F.abs(turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        joint = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
        serial = 2 * _upper_tail(F.abs(joint) / (F.sqrt(n - 1) * (size * size - 1) / 12))
        half = -sum(F.log(F.greatest(p, F.lit(1e-99))) for p in (uniform, mixed, runs, serial))
        return F.least(F.exp(-half) * (1 + half + half * half / 2 + half * half * half / 6), F.lit(1.0))

    return F.coalesce(*[F.when(body.rlike(shape), battery(alphabet)) for shape, alphabet in ENCODINGS])


def length_class(token: Column) -> Column:
    """Tokens of 24 to 31, 32 to 47, 48 to 63 characters and longer are judged apart."""
    n = F.char_length(token)
    return F.when(n < 32, 0).when(n < 48, 1).when(n < 64, 2).otherwise(3)


def report_limits(tokens: DataFrame) -> dict[int, float]:
    """Per length class, the p-value above which tokens are reported.

    `tokens` has columns class and p. Random tokens have evenly spread p-values and ordinary
    ones low p-values, so twice the tokens above one half estimates how many random ones there
    are. The limit is the lowest at which ordinary tokens make up at most FALSE_REPORTS of those
    reported, as far as that estimate, taken two standard errors high, can tell. Only counts of
    pooled p-values reach the driver: a few dozen for each class.
    """
    lowest, half = round(math.log10(LEAST_P) * STEPS), math.floor(math.log10(0.5) * STEPS) + 1
    step = F.greatest(F.floor(F.log10(F.greatest("p", F.lit(1e-99))) * STEPS), F.lit(lowest))
    pooled = defaultdict(dict)
    for row in tokens.groupBy("class", step.alias("step")).count().collect():
        pooled[row["class"]][row["step"]] = row["count"]

    def limit(counts: dict[int, int]) -> float:
        high = sum(n for s, n in counts.items() if s >= half)
        random = (high + 1 + 2 * math.sqrt(high + 1)) / (1 - 10 ** (half / STEPS))
        for s in range(lowest, 0):
            top = 10 ** ((s + 1) / STEPS)
            reported = sum(n for other, n in counts.items() if other > s)
            if reported - random * (1 - top) <= FALSE_REPORTS * reported:
                return top
        return 1.0

    return {length: limit(counts) for length, counts in pooled.items()}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, secrets (an array of start, rank, end, kind, value).

    Kinds are assign, access, hex and random; a random token never overlaps another
    kind. Positions count code points, end exclusive. Null texts count as empty and have
    no spans; repeated rows stay. Spans are saved once, since the limits for random
    tokens depend on those of all documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, text.rlike("(?i:passw|secret|token|api_?key)")),
                        lambda s: F.char_length(F.regexp_replace(s["value"], ASSIGNED, "")) >= 8)
    base = merged({"assign": assigned, "access": matches(text, ACCESS, text.contains("AKIA")),
                   "hex": matches(text, HEX, text.rlike("[0-9a-f]{32}"))})
    tokens = F.filter(matches(text, TOKEN, text.rlike(r"[A-Za-z0-9+/_-]{24}")), lambda s: (
        s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")))
    spans = docs.select(F.col(id_col).alias("doc_id"), base.alias("base"), tokens.alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (
        (b["start"] < t["end"]) & (t["start"] < b["end"]))))
    judged = F.transform(free, lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value"),
        length_class(t["value"]).alias("class"), randomness(t["value"]).alias("p")))
    found = saved(spans.select("doc_id", "base", judged.alias("tokens")), "secret-spans")

    limits = report_limits(found.select(F.inline("tokens")).select("class", "p"))
    limit = lambda c: F.coalesce(*[F.when(c == k, F.lit(top)) for k, top in limits.items()], F.lit(0.0))
    random = merged({"random": F.filter("tokens", lambda t: t["p"] > limit(t["class"]))})
    # Kinds are ordered as listed above where two spans start together.
    random = F.transform(random, lambda s: s.withField("rank", F.lit(len(BASE_KINDS))))
    return found.select("doc_id", F.array_sort(F.concat("base", random)).alias("secrets"))
