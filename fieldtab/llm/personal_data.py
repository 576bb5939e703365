"""Personal data and secrets in texts, found and redacted with Spark's own functions.

Exact rules find e-mail addresses, IP addresses, card numbers and international phone numbers. Two
generous generators then propose further spans: long tokens that may be secrets, and groups of digits
that may be phone numbers without a country code. Gradient-boosted trees judge the proposals by
their format and surroundings. The trees learn from proposals whose nature the text gives away (a value
assigned to a name such as ``password``, a number inside an international phone number), but never see
that hint, so they also know such values elsewhere. Proposals above a threshold are added. At most one in
a thousand of those that the text does not give away lies above it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.tables import table
from fieldtab.session import run_path
from fieldtab.sources.sinks import write_table

KINDS = ("email", "ip", "card", "phone", "secret")
# Repetition is possessive, and runs are entered at their start only, so that long texts take linear
# time and no stack. A match cannot continue differently, so the spans are those of the plain patterns.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LONG_TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,200}+(?![A-Za-z0-9])"
DIGIT_GROUPS = r"(?<![0-9])\(?[0-9]{2,4}[ ().-]{1,2}[0-9]{2,4}[ .-][0-9]{3,4}(?![0-9])"
SECRET_NAME = r"""(?i)(?:pass(?:word|wd)?|token|secret|api_?key)\s{0,3}[:=]\s{0,3}["']?$"""
TREES, DEPTH = 8, 3

Span = Callable[[Column], Column]


def bind(value: Column, body: Span) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end`` (code points), ``match``, ``before``, ``after``."""
    none = F.array().cast("array<struct<start: int, end: int, match: string, before: string, after: string>>")

    def place(found: Column) -> Column:
        def add(gaps: Column) -> Column:
            def step(done: Column, k: Column) -> Column:
                start = done["at"] + F.char_length(gaps[k])
                return bind(start, lambda s: F.struct(
                    (s + F.char_length(found[k])).alias("at"),
                    F.concat(done["out"], F.array(F.struct(
                        s.alias("start"), (s + F.char_length(found[k])).alias("end"), found[k].alias("match"),
                        F.right(gaps[k], F.lit(20)).alias("before"), F.left(gaps[k + 1], F.lit(1)).alias("after")))).alias("out")))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1),
                               F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda done: done["out"])
        return F.when(F.size(found) > 0, bind(F.split(text, pattern, -1), add)).otherwise(none)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit rule of card numbers: every second digit from the right is doubled."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, k: bind(
        d.cast("int") * (1 + k % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def spans_of(kind: str, found: Column, valid: Span) -> Column:
    return F.transform(F.filter(found, valid), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def rule_spans(text: Column) -> Column:
    """Spans found by the exact rules, in order: ``start``, ``kind`` (position in ``KINDS``), ``end``."""
    n_digits = lambda m: F.char_length(digits(m["match"]))
    return F.array_sort(F.concat(
        spans_of("email", matches(text, EMAIL), lambda m: F.lit(True)),
        spans_of("ip", matches(text, IP), lambda m: m["match"].rlike(IP_PARTS)),
        spans_of("card", matches(text, CARD), lambda m: passes_luhn(digits(m["match"]))),
        spans_of("phone", matches(text, PHONE), lambda m: n_digits(m).between(10, 15))))


def proposals(text: Column) -> Column:
    """Matches of the two generators with their ``kind``."""
    of_kind = lambda kind, pattern: F.transform(matches(text, pattern), lambda m: F.struct(
        *(m[c].alias(c) for c in ("start", "end", "match", "before", "after")), F.lit(KINDS.index(kind)).alias("kind")))
    return F.concat(of_kind("secret", LONG_TOKEN), of_kind("phone", DIGIT_GROUPS))


def features(m: Column) -> list[Column]:
    """Format and surroundings of a proposal, without the names that give its nature away."""
    value = m["match"]
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.char_length(value)
    return [m["kind"].cast("double"), F.char_length(value).cast("double"), share("[0-9]"), share("[A-Z]"), share("[aeiouAEIOU]"),
            F.regexp_count(value, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")).cast("double"), share("[ ().-]"),
            F.regexp_count(value, F.lit("[.]")).cast("double"), m["before"].rlike("[0-9.]$").cast("double"),
            m["after"].rlike("[0-9.]").cast("double")]


def known_nature(m: Column) -> Column:
    """1 or 0 where the surroundings tell whether a proposal is what its kind says."""
    secret = m["before"].rlike(SECRET_NAME) | m["match"].rlike("^AKIA[A-Z0-9]{16}$")
    return F.when(m["kind"] == KINDS.index("secret"), secret).otherwise(m["before"].rlike(r"\+[0-9]{1,3}[ .-]?$")).cast("double")


def tree_margin(tree: str, x: list[Column]) -> Column:
    """A fitted tree, given as its printed rules, as nested conditions."""
    lines = [line.strip() for line in tree.splitlines()[1:] if line.strip()]

    def read() -> Column:
        line = lines.pop(0)
        if line.startswith("Predict:"):
            return F.lit(float(line.split()[1]))
        feature, limit = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
        low = read()
        lines.pop(0)  # the matching "Else"
        return F.when(x[int(feature)] <= float(limit), low).otherwise(read())

    return read()


class ProposalJudge:
    """Boosted trees and the threshold from which a proposal counts as personal data."""

    def __init__(self, trees: list[str], weights: list[float], threshold: float = 0.0):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def margin(self, m: Column) -> Column:
        return bind(F.array(*features(m)), lambda x: sum(
            (tree_margin(tree, [x[k] for k in range(10)]) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0)))

    def spans(self, text: Column) -> Column:
        if not self.trees:
            return F.array().cast("array<struct<start: int, kind: int, end: int>>")
        chosen = F.filter(proposals(text), lambda m: self.margin(m) > self.threshold)
        return F.transform(chosen, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))


def fit_judge(docs: DataFrame) -> ProposalJudge:
    """Train on the proposals of all documents, and set the threshold by all of them.

    Without proposals of both natures nothing can be learnt, and no spans are added.
    """
    rows = write_table(
        docs.where(F.col("text").rlike("[0-9]"))  # no proposal is without a digit
        .select(F.explode(proposals(F.col("text"))).alias("m"))
        .select("m", known_nature(F.col("m")).alias("label"), *(f.alias(f"x{k}") for k, f in enumerate(features(F.col("m"))))),
        run_path(docs.sparkSession, "proposals"))
    counts = [r["count"] for r in rows.groupBy("label").count().collect()]
    if len(counts) < 2:
        return ProposalJudge([], [])
    # Spark looks for split points in a sample of rows unless the square of maxBins reaches their number.
    bins = max(32, math.isqrt(sum(counts)) + 1)
    table_ = VectorAssembler(inputCols=[f"x{k}" for k in range(10)], outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins, seed=3).fit(table_.select("features", "label"))
    judge = ProposalJudge([t.toDebugString for t in model.trees], list(model.treeWeights))
    worst = rows.where("label = 0").agg(F.percentile(judge.margin(F.col("m")), F.lit(0.999))).first()[0]
    judge.threshold = max(0.0, worst)
    return judge


def with_spans(docs: DataFrame, judge: ProposalJudge, text: str = "text") -> DataFrame:
    """``docs`` with ``rule_spans`` and ``all_spans``; null texts count as empty.

    Spans added by the trees never overlap one that the rules found.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    clear = lambda s: ~F.exists("rule_spans", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
    # Most texts have neither a digit nor an at sign, and then no span of any kind.
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    where_possible = lambda spans: F.when(value.rlike("[0-9@]"), spans).otherwise(none)
    return (docs.withColumn("rule_spans", where_possible(rule_spans(value)))
            .withColumn("added_spans", where_possible(judge.spans(value)))
            .withColumn("all_spans", F.array_sort(F.concat("rule_spans", F.filter("added_spans", clear)))).drop("added_spans"))


def redact(docs: DataFrame, judge: ProposalJudge, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``."""
    value, names = F.col(text), F.array(*map(F.lit, KINDS))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(F.substring(value, done["at"] + 1, s["start"] - done["at"]), F.lit("["), names[s["kind"]], F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] >= done["at"], F.concat(done["out"], F.array(piece))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    redacted = F.aggregate("all_spans", start, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(value, done["at"] + 1, F.char_length(value))))
    return (with_spans(docs, judge, text)
            .withColumn(text, F.when(F.size("all_spans") > 0, redacted).otherwise(value)).select(*docs.columns))


def spans_text(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many spans each rule found, their digest, and all spans."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return with_spans(docs, fit_judge(docs)).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(spans_text("rule_spans"), 256).alias("base_sha256"),
        spans_text("all_spans").alias("spans"))
