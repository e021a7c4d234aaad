"""Personal data in text: fixed formats, and look-alikes judged by boosted trees.

Four formats are always found: e-mail addresses, IPv4 addresses, card numbers
and international phone numbers.  Beside them, generators of high recall
propose further spans, overlapping or not: any run of digits as long as an
account or card number, phone-like digit groups without a country code, and
loose address forms.  Gradient-boosted trees score these candidates by format
and context.  They learn from the candidates of all documents, where those that
are also spans of a fixed format count as personal data, and a threshold
calibrated on held-out documents selects what is added.

Everything runs as column expressions: the trained trees are turned into one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 12
CALIBRATION_GROUP = 10
LEAF_CANDIDATES = 10
SPAN = "struct<start: int, end: int, match: string>"

# Leftmost matches that do not overlap, as of the plain patterns in the
# comments; possessive repeats and fixed starts keep the search linear.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ of 16 to 19 digits
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){16,19}(?![\x20-]?[0-9]))[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Candidates beyond the fixed formats.
GENERATORS = {
    "number": r"(?=[0-9])(?<![0-9])[0-9]{12,19}(?![0-9])",
    "contact": r"(?=[0-9(])(?<![0-9+(])[0-9(](?:[\x20().-]{0,2}[0-9]){8,13}(?![0-9])",
    "address": r"(?<![^\s<>,;:()\[\]])[^\s@<>,;:()\[\]]{1,64}@[^\s@<>,;:()\[\]]{2,255}",
}
KINDS = [*FORMATS, *GENERATORS]

# What a text must hold for a pattern to match at all; most texts are done after this.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9][0-9\x20-]{14}",
    "phone": r"\+[0-9]",
    "number": r"[0-9]{12}",
    "contact": r"[0-9(][0-9\x20().-]{8}",
    "address": "@",
}


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """Every match with its start and end in characters; none where ``hint`` is absent.

    What lies between the matches gives their places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done.at + F.length(piece.gap)
        end = start + F.length(piece.match)
        span = F.struct(start.alias("start"), end.alias("end"), piece.match.alias("match"))
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(piece.match.isNull(), done.spans).otherwise(F.concat(done.spans, F.array(span))).alias("spans"),
        )

    found = F.aggregate(pieces, nothing, add, lambda done: done.spans)
    hinted = F.contains(text, F.lit(hint)) if hint == "@" else F.regexp_like(text, F.lit(hint))
    return F.when(hinted, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the digits pass the Luhn check."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(k % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add)
    return (F.length(digits) > 0) & (total % 10 == 0)


def _valid(kind: str, match: Column) -> Column:
    """What a match of a fixed format must hold besides its pattern."""
    digits = F.length(_digits(match))
    if kind == "ip":
        numbers = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(numbers, lambda n: (F.length(n) <= 3) & (F.concat(F.lit("0"), F.left(n, F.lit(3))).cast("int") <= 255))
    if kind == "card":
        return digits.between(16, 19) & _luhn(_digits(match))
    if kind == "phone":
        return digits.between(8, 15)
    return F.lit(True)


def _once(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` with further columns, each computed once however often it is used later."""
    made = F.struct(*(c.alias(name) for name, c in columns.items()))
    return docs.select("*", F.inline(F.array(made)))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with a column of spans for each kind in ``KINDS``, from its ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = _once(docs.drop(*KINDS), **{k: _spans(text, p, HINTS[k]) for k, p in (FORMATS | GENERATORS).items()})
    return found.withColumns({k: F.filter(k, lambda s: _valid(k, s.match)) for k in FORMATS})


FEATURES = [
    "is_number", "is_contact", "is_address", "length", "digits", "separators", "luhn", "plus_before",
    "digit_near_before", "digit_near_after", "letter_before", "letter_after", "dots_behind_at", "first_digit",
]


def _number(condition: Column) -> Column:
    return F.coalesce(condition.cast("double"), F.lit(0.0))


def _features(text: Column, kind: str, span: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    match, digits = span.match, _digits(span.match)
    before = F.substring(text, F.greatest(span.start - CONTEXT + 1, F.lit(1)), F.least(span.start, F.lit(CONTEXT)))
    after = F.substring(text, span.end + 1, F.lit(CONTEXT))
    return [
        *(F.lit(float(kind == g)) for g in GENERATORS),
        F.length(match).cast("double"),
        F.length(digits).cast("double"),
        F.length(F.regexp_replace(match, r"[^\x20().-]", "")).cast("double"),
        _number(_luhn(digits)),
        _number(F.regexp_like(before, F.lit(r"\+[0-9]{0,3}[\x20(-]{0,2}$"))),
        _number(F.regexp_like(before, F.lit(r"[0-9][\x20.-]$"))),
        _number(F.regexp_like(after, F.lit(r"^[\x20.-]?[0-9]"))),
        _number(F.regexp_like(before, F.lit(r"\p{L}$"))),
        _number(F.regexp_like(after, F.lit(r"^\p{L}"))),
        F.length(F.regexp_replace(F.regexp_extract(match, "@(.*)", 1), r"[^.]", "")).cast("double"),
        F.substring(F.concat(digits, F.lit("0")), 1, 1).cast("double"),
    ]


class CandidateModel(NamedTuple):
    """Boosted trees, as (weight, root) with nested (feature, threshold, left, right) or a value."""

    trees: list[tuple[float, tuple | float]]
    threshold: float


def _read_node(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _read_node(node.leftChild()), _read_node(node.rightChild())


def _tree_value(node: tuple | float, features: Column) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(features[feature] <= threshold, _tree_value(left, features)).otherwise(_tree_value(right, features))


def _same_place(a: Column, b: Column) -> Column:
    return (a.start == b.start) & (a.end == b.end)


def count_candidates(docs: DataFrame) -> DataFrame:
    """The candidates of all documents as (part, label, features, n): alike ones are one row with their number.

    ``part`` is one of four, by a hash of the text.
    """
    fixed = F.concat(*FORMATS)
    candidates = F.concat(
        *(
            F.transform(
                g,
                lambda s: F.struct(
                    F.array(*_features(F.col("text"), g, s)).alias("features"),
                    F.exists(fixed, lambda b: _same_place(s, b)).cast("double").alias("label"),
                ),
            )
            for g in GENERATORS
        )
    )
    return (
        find_candidates(docs.select("text"))
        .select(F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), F.explode(candidates).alias("c"))
        .groupBy("part", "c.label", "c.features")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )


def fit_candidates(docs: DataFrame, precision: float = 0.8) -> CandidateModel | None:
    """Train on the candidates of all documents.

    A quarter of the documents calibrates the threshold: going down from the
    highest score, it is the last one where ``precision`` of the candidates
    around it are personal data.  None when there is only one class to learn
    from, or no score is that precise.
    """
    rows = count_candidates(docs).withColumn("features", array_to_vector("features")).persist()
    try:
        training = rows.where("part != 0")
        classes = training.groupBy("label").agg(F.sum("n").alias("n")).collect()
        if len(classes) < 2:
            return None
        # a leaf stands for at least ten candidates, however many of them are alike
        least = min(0.49, LEAF_CANDIDATES / sum(c.n for c in classes))
        booster = GBTClassifier(
            maxDepth=3, maxIter=12, stepSize=0.3, seed=1, maxBins=32, weightCol="n", minWeightFractionPerNode=least
        )
        model = booster.fit(training)
        score = vector_to_array("rawPrediction")[1]
        # scores are bounded, so rounding leaves a few thousand levels
        levels = (
            model.transform(rows.where("part = 0"))
            .groupBy(F.round(score, 3).alias("score"))
            .agg(F.sum(F.col("label") * F.col("n")).alias("real"), F.sum("n").alias("n"))
            .orderBy(F.desc("score"))
            .collect()
        )
    finally:
        rows.unpersist()
    threshold, real, n = None, 0.0, 0
    for place, level in enumerate(levels, 1):
        real, n = real + level.real, n + level.n
        if n >= CALIBRATION_GROUP or place == len(levels):
            if real < precision * n:
                break
            threshold, real, n = level.score - 0.0005, 0.0, 0
    if threshold is None:
        return None
    trees = [(w, _read_node(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees, strict=True)]
    return CandidateModel(trees, threshold)


def find_personal_data(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """``docs`` with a column of spans (start, end, match) for each kind in ``KINDS``.

    Places count characters from 0, the end exclusive.  Spans of the fixed
    formats always stay; those of the generators are kept where ``model``
    accepts them and no fixed format covers them.  A null text has no spans.
    Columns named like a kind are replaced, all others kept.
    """
    found = find_candidates(docs)
    if model is None:
        return found.withColumns({g: F.array().cast(f"array<{SPAN}>") for g in GENERATORS})
    fixed = F.concat(*FORMATS)

    def accepted(kind: str, span: Column) -> Column:
        covered = F.exists(fixed, lambda b: (b.start <= span.start) & (b.end >= span.end))
        # the features as an array of one, so that each is computed once for all trees
        scored = F.exists(
            F.array(F.array(*_features(F.col("text"), kind, span))),
            lambda x: reduce(lambda a, b: a + b, (w * _tree_value(t, x) for w, t in model.trees)) >= model.threshold,
        )
        return ~covered & scored

    return _once(
        found.withColumnsRenamed({g: f"{g}_" for g in GENERATORS}),
        **{g: F.filter(f"{g}_", lambda s: accepted(g, s)) for g in GENERATORS},
    ).drop(*(f"{g}_" for g in GENERATORS))


def span_text(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans of the kinds, comma-joined, by kind and then start."""
    listed = (F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s.start, s.end)) for k in kinds)
    return F.array_join(F.concat(*listed), ",")


def redacted(text: Column) -> Column:
    """``text`` with every found span replaced by its kind in brackets; overlapping ones by the first."""
    spans = F.array_sort(
        F.concat(*(F.transform(k, lambda s: F.struct(s.start, s.end, F.lit(f"[{k}]").alias("mark"))) for k in KINDS))
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done.at + 1, span.start - done.at)
        parts = F.when(span.start < done.at, done.parts).otherwise(F.concat(done.parts, F.array(kept, span.mark)))
        return F.struct(F.greatest(done.at, span.end).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, nothing, replace, finish)).otherwise(text)
