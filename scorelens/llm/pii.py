"""Finding personal data in texts, with DataFrame functions only.

Patterns with checks find e-mail addresses, IP addresses, payment cards and phone numbers in their usual forms. They miss
unusual ones: a phone number without its country code, an address that says "at" for @. So broad patterns propose every number
of seven digits or more and everything like an address. Boosted trees rate the proposals by their format and by the words before them.

The trees learn from the corpus itself. A proposal that the strict patterns confirm is an example of personal data, and any other is
a counterexample. What the strict patterns check (check digits, a plus sign, the @) is hidden from the trees, so they
learn how such data looks besides that. On examples held back from training, a threshold for each kind of proposal is chosen so that
at least the given share of those above it is confirmed. Proposals above it become spans wherever no pattern has found anything.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.llm.spans import apart, bound, matches
from scorelens.llm.steps import stored

# Possessive quantifiers and the look back at a run's start change no match. They keep long runs from taking quadratic time.
_NAME = r"[A-Za-z0-9._%+-]"
_NAME_START = rf"(?:(?<!{_NAME})|\G)"
EMAIL = rf"{_NAME_START}{_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: An IP address whose parts are at most 255.
VALID_IP = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

_AT = r"(?:@|\x20?[\[(]\x20?at\x20?[\])]\x20?)"
_DOT = r"(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)"
ADDRESS_LIKE = rf"{_NAME_START}{_NAME}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)*+"
NUMBER_LIKE = r"\(?[0-9](?:[\x20().\x2F-]{0,2}[0-9])++"

#: Kinds of spans in the order in which they are listed. The last two are proposals that the trees have confirmed.
KINDS = ("email", "ip", "card", "phone", "number", "address")
#: Words that announce personal data, in the languages of the corpus.
HINTS = "(?i)(tel|phone|fon|call|mobile|card|karte|tarjeta|carte|mail|contact|ip)[^A-Za-z]*$"
CONTEXT = 24
SPANS = "array<struct<kind:int,start:int,end:int>>"
PROPOSALS = "array<struct<kind:int,start:int,end:int,value:string,before:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of ``digits`` is right."""
    # From the right, every second digit counts double, and the digits of that are added.
    worth = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.translate(c, "0123456789", "0246813579").cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """What the strict patterns find in ``text``: (kind, start, end), in this order."""
    digits = lambda m: F.regexp_replace(m["value"], "[^0-9]", "")
    size = lambda m: F.length(digits(m))
    checks = (
        (EMAIL, lambda m: F.lit(True)),
        (IP, lambda m: m["value"].rlike(VALID_IP)),
        (CARD, lambda m: F.when(size(m).between(16, 19), _luhn(digits(m))).otherwise(False)),
        (PHONE, lambda m: size(m).between(8, 15)),
    )
    return F.concat(*[_spans(i, F.filter(matches(text, pattern), check)) for i, (pattern, check) in enumerate(checks)])


def _spans(kind: int, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind), m["start"], m["end"])).cast(SPANS)


def proposals(text: Column) -> Column:
    """Everything in ``text`` that may be personal data: (kind, start, end, value, before)."""

    def listed(kind: str, pattern: str, usable) -> Column:
        named = lambda m: F.struct(F.lit(KINDS.index(kind)), m["start"], m["end"], m["value"], m["before"])
        return F.transform(F.filter(matches(text, pattern, CONTEXT), usable), named).cast(PROPOSALS)

    long_enough = lambda m: F.length(F.regexp_replace(m["value"], "[^0-9]", "")) >= 7
    return F.concat(listed("number", NUMBER_LIKE, long_enough), listed("address", ADDRESS_LIKE, lambda m: F.lit(True)))


def features(proposal: Column) -> Column:
    """Format and context of a proposal as an array of numbers."""
    plain = F.regexp_replace(F.regexp_replace(proposal["value"], _AT, "@"), _DOT, ".")
    before = F.regexp_replace(proposal["before"], r"\+$", "")
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern))
    parts = [
        proposal["kind"],
        F.length(plain),
        count(plain, "[0-9]"),
        count(plain, "[0-9]+"),
        count(plain, "[A-Za-z]"),
        count(plain, r"\."),
        count(plain, r"[\x20()\x2F-]"),
        F.length(F.regexp_extract(plain, "^[^0-9]*([0-9]*)", 1)),
        F.length(F.regexp_extract(plain, "([0-9]*)[^0-9]*$", 1)),
        F.coalesce(F.regexp_extract(plain, "([0-9])", 1).try_cast("int"), F.lit(-1)),
        before.rlike("[A-Za-z0-9_]$").cast("int"),
        before.rlike("[^A-Za-z0-9_\x20]$").cast("int"),
        before.rlike(HINTS).cast("int"),
        count(before, "[0-9]"),
    ]
    return F.array(*[p.cast("double") for p in parts])


def _tree(node, values: Column) -> Column:
    """One regression tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    is_left = F.element_at(values, split.featureIndex() + 1) <= split.threshold()
    return F.when(is_left, _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


@dataclass
class PersonalDataModel:
    """Boosted trees with the least score at which a proposal of each kind counts."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, values: Column) -> Column:
        return reduce(lambda a, b: a + b, [_tree(t._java_obj.rootNode(), values) * w for t, w in zip(self.trees, self.weights)])

    def accepts(self, proposal: Column) -> Column:
        """Whether ``proposal`` is personal data by its format and context."""
        limit = F.lit(None).cast("double")
        for kind, threshold in self.thresholds.items():
            limit = F.when(proposal["kind"] == kind, threshold).otherwise(limit)
        return F.coalesce(bound(features(proposal), self.score) >= limit, F.lit(False))


def train(docs: DataFrame, precision: float = 0.98, trees: int = 12) -> PersonalDataModel:
    """A model of personal data learned from all different texts of ``docs``.

    A kind of proposal without a threshold that keeps ``precision`` on held-out examples is never accepted. That is so for about fifty
    examples or fewer.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    held_out = (F.pmod(F.xxhash64("text", F.lit("held out")), F.lit(3)) == 0).alias("held_out")
    found = texts.select(F.xxhash64("text").alias("text_key"), held_out, proposals(F.col("text")).alias("all"), base_spans(F.col("text")).alias("base"))
    # Copies of a text count once. Only proposals are shuffled for that, not the texts.
    found = found.filter(F.size("all") > 0).dropDuplicates(["text_key"])
    free = F.transform(apart(F.col("all"), F.col("base")), lambda p: F.struct(p["kind"], p["start"]))
    each = found.select("held_out", free.alias("free"), F.explode("all").alias("p"))
    rows = each.select(
        F.col("p.kind").alias("kind"),
        (~F.array_contains("free", F.struct("p.kind", "p.start"))).cast("double").alias("label"),
        features(F.col("p")).alias("values"),
        "held_out",
    )
    rows = stored(rows, "personal-data-examples")
    learned = rows.filter("not held_out")
    if learned.select("label").distinct().count() < 2:
        return PersonalDataModel()
    boosted = GBTClassifier(maxIter=trees, maxDepth=4, seed=1, featuresCol="vector").fit(learned.select("label", array_to_vector("values").alias("vector")))
    model = PersonalDataModel(boosted.trees, boosted.treeWeights)
    scored = rows.filter("held_out").select("kind", "label", model.score(F.col("values")).alias("score"))
    # Scores are few, as trees have few leaves; the window orders them, not the examples.
    tied = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    rated = tied.select("kind", "score", (F.sum("right").over(above) / (F.sum("n").over(above) + 1)).alias("precision"))
    limits = rated.filter(F.col("precision") >= precision).groupBy("kind").agg(F.min("score").alias("score"))
    model.thresholds = {r.kind: r.score for r in limits.collect()}
    return model


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with a column ``personal``: the personal data in ``text`` as an array of (kind, start, end), in order.

    Spans of different kinds may overlap, but those of kind "number" and "address" (see ``KINDS``) stand where no other is. An input
    column of that name is replaced. Every row is kept; null and empty texts have no personal data. Nothing is shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def with_more(base: Column) -> Column:
        free = bound(proposals(text), lambda p: apart(p, base))
        more = F.transform(F.filter(free, model.accepts), lambda p: F.struct(p["kind"], p["start"], p["end"]))
        return F.array_sort(F.concat(base, more.cast(SPANS)))

    return docs.withColumn("personal", bound(base_spans(text), with_more if model.thresholds else lambda base: F.array_sort(base)))


def listed(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document under ``folder``: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs)).select("doc_id", "personal")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{KINDS[i]}") for i in range(4)],
        F.sha2(listed(F.filter("personal", lambda s: s["kind"] < 4)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
