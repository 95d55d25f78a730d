"""Finding credentials in texts, with DataFrame functions only.

Three patterns find assignments (``password: ...``), cloud access keys and long hexadecimal runs. Beyond
them, every long run of key characters is tested. The encoding of a run (hexadecimal, base 32 or base 64) is inferred
from its characters, and the run counts as random if two things hold.

First, it is no ordinary text. A fixed model describes words, paths, slugs, names in any case, numbers and lines of
dashes: pieces of letters in one case, digits or signs, with usual letter frequencies. The probability of the run under
this model, divided by that of a uniform draw from its alphabet, bounds the p-value of taking ordinary text for a key
(Markov's inequality), at any length. The Benjamini-Hochberg procedure keeps the expected share of false discoveries among the runs of each text at
``false_discovery_rate``. So the secrets of a text never depend on other texts.

Second, a battery of randomness tests does not reject that its symbols are uniform draws from that alphabet. The p-values of the
battery go through the same procedure, so that a text with many keys does not lose some of them by chance:

* chi-squared: do all symbols occur equally often?
* runs: does the run switch between the halves of the alphabet as often as chance would?
* serial correlation: does a symbol tell anything about the next one?
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.spans import apart, bound, masked, matches

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
KEY_RUN = "[A-Za-z0-9+/_-]{20,}"
#: A piece of ordinary text; one in six characters starts a new one.
PIECE = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
PIECE_KINDS, PIECE_START = 5, 1 / 6
#: Characters of ordinary text and how often each occurs among those of its kind.
FREQUENCIES = {"e": 0.12, "tainosr": 0.072, "lhdcum": 0.036, "bfgjkpqvwxyz": 0.0133, "0123456789": 0.1, "+/_-": 0.25}

#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = {
    16: "0123456789abcdef",
    32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Expected share of random keys among the runs that the battery rejects.
REJECTION_RATE = 0.001

SPANS = "array<struct<start:int,kind:int,end:int>>"


def departure(value: Column, size: int) -> Column:
    """Sum of the squared test statistics of ``value`` over the alphabet of ``size`` symbols."""
    n = F.length(value).cast("double")
    counts = F.transform(
        F.split(F.lit(ALPHABETS[size]), ""), lambda c: n - F.length(F.replace(value, c, F.lit("")))
    )
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    df = size - 1.0
    chi = (F.cbrt((squares * size / n - n) / df) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5
    # Too even a spread is no sign of a word.
    chi = F.greatest(chi, F.lit(0.0))

    middle = (size - 1) / 2
    symbols = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABETS[size]), c) - 1.0 - middle)
    zero = F.struct(*[F.lit(0.0).alias(k) for k in ("last", "high", "switches", "product", "square")])

    def step(s: Column, x: Column) -> Column:
        return F.struct(
            x.alias("last"),
            (s["high"] + (x > 0).cast("double")).alias("high"),
            (s["switches"] + (x * s["last"] < 0).cast("double")).alias("switches"),
            (s["product"] + x * s["last"]).alias("product"),
            (s["square"] + x * x).alias("square"),
        )

    def others(s: Column) -> Column:
        mean = 2 * s["high"] * (n - s["high"]) / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.25)))
        runs = (s["switches"] - mean) / spread
        serial = s["product"] / s["square"] * F.sqrt(n)
        return runs * runs + serial * serial

    return F.pow(chi, F.lit(2.0)) + F.aggregate(symbols, zero, step, others)


def departure_p_value(square: Column) -> Column:
    """How likely a random key departs from uniformity by ``square`` or more (chi-squared with three degrees of freedom)."""
    root = F.sqrt(square / 2)
    t = 1 / (1 + 0.3275911 * root)
    # A polynomial for the complementary error function, with an error below 2e-7.
    erfc = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.exp(-square / 2) * (erfc + root * 2 / pi**0.5)


def discoveries(runs: Column, p: str, rate: float) -> Column:
    """The largest p-value (field ``p``) of the bound array ``runs`` that the Benjamini-Hochberg procedure rejects, or -1."""
    ordered = F.array_sort(F.transform(runs, lambda r: r[p]))
    limits = F.transform(ordered, lambda x, i: F.when(x <= rate * (i + 1) / F.size(runs), x).otherwise(-1.0))
    return F.coalesce(F.array_max(limits), F.lit(-1.0))


def text_p_value(value: Column, size: Column) -> Column:
    """At most how likely ordinary text looks as much like a random key over ``size`` symbols as ``value`` does."""
    n = F.length(value)
    pieces = F.regexp_count(value, F.lit(PIECE))
    # The encoding is the best of three.
    logs = n * F.log(size.cast("double")) + log(len(ALPHABETS))
    logs += pieces * log(PIECE_START / PIECE_KINDS) + (n - pieces) * log(1 - PIECE_START)
    for chars, share in FREQUENCIES.items():
        logs += (n - F.length(F.translate(F.lower(value), chars, ""))) * log(share)
    return F.exp(F.least(logs, F.lit(0.0)))


def random_runs(text: Column, false_discovery_rate: float) -> Column:
    """Runs of key characters that look random, as (start, end, value, size, p)."""
    kind = "struct<start:int,end:int,value:string,size:int,p:double>"

    def rated(run: Column) -> Column:
        value = run["value"]
        size = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(value.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
        return F.struct(run["start"], run["end"], value, size, text_p_value(value, size)).cast(kind)

    def tested(run: Column) -> Column:
        far = lambda value: (
            F.when(run["size"] == 16, departure(F.lower(value), 16)).when(run["size"] == 32, departure(value, 32)).otherwise(departure(value, 64))
        )
        return run.withField("p", bound(bound(F.translate(run["value"], "-_", "+/"), far), departure_p_value))

    def within(runs: Column) -> Column:
        """Runs that are no ordinary text."""
        return bound(discoveries(runs, "p", false_discovery_rate), lambda limit: F.filter(runs, lambda r: r["p"] <= limit))

    def uniform(runs: Column) -> Column:
        """Runs that the battery does not reject."""
        return bound(discoveries(runs, "p", REJECTION_RATE), lambda limit: F.filter(runs, lambda r: r["p"] > limit))

    unusual = bound(F.transform(matches(text, KEY_RUN), rated), within)
    return bound(F.transform(unusual, tested), uniform)


def secret_spans(text: Column, false_discovery_rate: float = 0.05) -> Column:
    """All secrets of ``text`` as an array of (start, kind, end), in order; null counts as empty.

    ``kind`` is an index into ``KINDS``. Runs that look random are added where no pattern has found anything.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    spans = lambda kind, found: F.transform(found, lambda m: F.struct(m["start"], F.lit(kind), m["end"])).cast(SPANS)
    long_enough = lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 6
    base = F.concat(
        spans(0, F.filter(matches(text, ASSIGNMENT), long_enough)),
        spans(1, matches(text, ACCESS_KEY)),
        spans(2, matches(text, HEX_RUN)),
    )
    free = lambda found: bound(random_runs(text, false_discovery_rate), lambda runs: apart(runs, found))
    return bound(base, lambda found: F.array_sort(F.concat(found, spans(3, free(found)))))


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """``docs`` with a column ``secrets``: the secrets of ``text`` as an array of (start, kind, end).

    An input column of that name is replaced. Every row is kept; null and empty texts have no secrets.
    Each text is judged by itself, so nothing is shuffled.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), false_discovery_rate))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans share one."""
    return masked(text, spans, mask)


def listed(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document under ``folder``: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
