"""Personal data in texts, found with built-in Spark expressions only.

Strict rules find e-mail addresses, IP addresses, payment cards and phone
numbers; each kind is matched from left to right and matches that fail their
check (range, digit count, Luhn) are dropped. These spans are always reported.

Wider generators then propose spans that people also write, such as numbers with
other separators, numbers with a mistyped digit and spelt-out addresses. Numbers
often stand side by side, so every part of a run of digits that begins and ends at
a separator and has 7 to 19 digits is a proposal of its own. Boosted trees score
each proposal by its format and the characters around it. They learn which
proposals are strict spans when read alone, and see nothing of the checks
themselves. All documents count: their proposals are grouped by format, and the
trees learn from each format with its number of proposals. For the thresholds, each
half of the documents, by a hash of the id, is scored by trees that learnt from the
other half; each kind gets the lowest threshold at which at least 95 % of all
proposals are strict. A kind without such a threshold adds only proposals that are
strict themselves. For these a score of 0.25 is enough: one number in ten passes the
Luhn check by chance, so parts of tables of numbers score about 0.1, and formats in
which cards are written score more. Of overlapping
proposals the strict ones come first, then those with the best score. The trees
become a column expression, so one pass over the texts finds everything without a
join.

Positions are code points, the end exclusive. Null and empty texts have no
spans. With no proposals to learn from, only strict spans and strict parts of runs
of digits are found.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import keyed_texts, saved

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
STRICT_SCORE = 0.25
STEPS = 20
SPAN = "struct<start:int,end:int,kind:int,found:string>"
PROPOSAL = "struct<start:int,end:int,kind:int,found:string,before:string,after:string>"
LEAST_DIGITS, MOST_DIGITS = 7, 19
BESIDE = 4

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Possessive repeats and look-behinds keep every search linear in the text; they
# match the same spans as the plain patterns.
_STRICT = (
    ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("", r"[0-9](?:[ -]?+[0-9])++"),
    ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
)
_PROPOSED = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]|at ) ?[A-Za-z0-9-]++"
    r"(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[A-Za-z0-9-]++)++"
    r"|\+?\(?[0-9](?:[ ().:/-]{0,3}+[0-9]){6,}+")
_FEATURES = ("length", "digits", "letters", "spaces", "dots", "dashes", "brackets", "others",
             "first", "joined_before", "joined_after", "quoted", "groups", "digits_before", "digits_after")


def _located(text: Column, pattern: str, kind: Column | None = None) -> Column:
    """All matches with their places, from the text between the matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        at = done["at"] + pair["gap"]
        end = at + F.length(pair["found"])
        span = F.struct(at.alias("start"), end.alias("end"),
                        (F.lit(-1) if kind is None else kind).cast("int").alias("kind"),
                        pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    digits = F.split(F.reverse(_digits(found)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _is_valid(kind: int, found: Column) -> Column:
    n = F.length(_digits(found))
    return (F.lit(True), found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            n.between(12, 19) & _passes_luhn(found), n.between(9, 15))[kind]


def _valid(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: _is_valid(kind, s["found"]))


def count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def strict_spans(text: Column) -> Column:
    """Spans of the strict rules, by kind and place."""
    none = F.array().cast(f"array<{SPAN}>")
    kinds = []
    for kind, (mark, pattern) in enumerate(_STRICT):
        present = F.contains(text, F.lit(mark)) if mark else F.lit(True)
        if kind in (1, 2):
            present &= text.rlike("[0-9]{2}|[0-9][ .-][0-9]")
        kinds.append(F.when(present, _valid(_located(text, pattern, F.lit(kind)), kind)).otherwise(none))
    return F.concat(*kinds)


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _digit_parts(run: Column, near: Column) -> Column:
    """The parts of a run of digits that begin and end at a separator.

    ``near`` is the run with ``BESIDE`` characters on both sides.
    """
    longest = MOST_DIGITS + 3 * (MOST_DIGITS - 1)

    def from_group(groups: Column, first: Column, i: Column) -> Column:
        def part(window: Column, last: Column) -> Column:
            size = last["end"] - first["start"]
            marks = F.length(F.regexp_extract(F.substring(window, 1, BESIDE), r"\+?\(?$", 0))
            return F.struct(
                (run["start"] + first["start"] - marks).alias("start"), (run["start"] + last["end"]).alias("end"),
                F.lit(-1).alias("kind"), F.substring(window, BESIDE + 1 - marks, marks + size).alias("found"),
                F.substring(window, F.lit(1), BESIDE - marks).alias("before"),
                F.substring(window, BESIDE + 1 + size, F.lit(BESIDE)).alias("after"))

        window = F.substring(near, first["start"] + 1, F.lit(longest + 2 * BESIDE))
        lasts = F.filter(F.slice(groups, i + 1, F.lit(MOST_DIGITS)),
                         lambda last: last["end"] - first["start"] <= longest)
        return _bound(window, lambda w: F.transform(lasts, lambda last: part(w, last)))

    parts = _bound(_located(run["found"], "[0-9]++"), lambda groups: F.flatten(
        F.transform(groups, lambda first, i: from_group(groups, first, i))))
    return F.filter(parts, lambda s: F.length(_digits(s["found"])).between(LEAST_DIGITS, MOST_DIGITS))


def proposed_spans(text: Column) -> Column:
    """Spans of the wide generators, which may overlap, with the kind that each would have."""
    found = F.when(text.rlike("[0-9@]|[(\\[ ]at[)\\] ]"), _located(text, _PROPOSED)).otherwise(
        F.array().cast(f"array<{SPAN}>"))

    def proposals(s: Column) -> Column:
        lead = F.least(s["start"], F.lit(BESIDE))
        near = F.concat(F.repeat(F.lit(" "), BESIDE - lead), F.substring(
            text, s["start"] - lead + 1, lead + s["end"] - s["start"] + BESIDE))
        whole = lambda n: F.array(s.withField("before", F.substring(n, 1, BESIDE)).withField(
            "after", F.substring(n, s["end"] - s["start"] + BESIDE + 1, F.lit(BESIDE))))
        return _bound(near, lambda n: F.when(s["found"].rlike("@|at"), whole(n).cast(f"array<{PROPOSAL}>"))
                      .otherwise(_digit_parts(s, n).cast(f"array<{PROPOSAL}>")))

    def kind(found: Column) -> Column:
        n = F.length(_digits(found))
        return (F.when(found.rlike("@|at"), 0)
                .when(found.rlike(r"^[0-9]{1,3}(?:[.: /-]+[0-9]{1,3}){3}$"), 1)
                .when((n >= 12) & ~found.startswith("+"), 2).otherwise(3))

    return F.transform(F.flatten(F.transform(found, proposals)), lambda s: s.withField("kind", kind(s["found"])))


def _strict_alone(span: Column) -> Column:
    """Whether a strict rule would report the span if nothing stood beside it."""
    strict = F.lit(False)
    for kind, (_, pattern) in enumerate(_STRICT):
        strict = F.when(span["kind"] == kind, span["found"].rlike(f"^(?:{pattern})$")
                        & _is_valid(kind, span["found"])).otherwise(strict)
    return strict


def _features(span: Column) -> dict[str, Column]:
    """Format of a proposal and the characters beside it, as numbers."""
    found = span["found"]
    count = lambda kept: F.length(F.regexp_replace(found, f"[^{kept}]", ""))
    before, after = span["before"], span["after"]
    columns = (F.length(found), count("0-9"), count("A-Za-z"), count(" "), count("."), count("-"),
               count("()\\[\\]"), count(":/_%@"), F.ascii(_digits(found)),
               before.rlike("[A-Za-z0-9]$"), after.rlike("^[A-Za-z0-9]"),
               before.rlike("[\"'=:/]$") | after.rlike("^[\"'=/]"),
               F.size(F.split(found, "[^0-9]+")),
               before.rlike("[0-9][ ().:/-]{0,3}$"), after.rlike("^[ ().:/-]{0,3}[0-9]"))
    return {name: c.cast("double") for name, c in zip(_FEATURES, columns)}


@dataclass
class SpanModel:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)`` or leaves."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, features: list[Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        return sum((weight * value(tree) for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))


def _as_tuples(node):
    if not node.getClass().getSimpleName().startswith("Internal"):
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()),
            _as_tuples(node.leftChild()), _as_tuples(node.rightChild()))


def _fit_trees(formats: DataFrame) -> SpanModel:
    """Trees that tell strict formats from others, each weighing ``n`` proposals.

    Spark looks for split points in 10,000 rows or the square of the number of bins,
    whichever is more; with so many bins it looks in all of them.
    """
    rows = formats.count()
    bins = 32 if rows <= 10_000 else isqrt(rows) + 1
    fitted = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, weightCol="n", maxBins=bins).fit(
        VectorAssembler(inputCols=[*_FEATURES, "kind"], outputCol="features").transform(formats))
    return SpanModel([_as_tuples(t._java_obj.rootNode()) for t in fitted.trees], list(fitted.treeWeights))


def fit_spans(docs: DataFrame) -> SpanModel:
    """Learn from all documents which proposals look like personal data."""
    spans = keyed_texts(docs).select(
        (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).alias("first_half"),
        F.explode(proposed_spans(F.col("text"))).alias("span"))
    formats = saved(spans.groupBy(
        "first_half", F.col("span.kind").alias("kind"), _strict_alone(F.col("span")).cast("double").alias("label"),
        *[c.alias(name) for name, c in _features(F.col("span")).items()])
        .agg(F.count("*").cast("double").alias("n")), "proposal-formats")
    if formats.select("first_half", "label").distinct().count() < 4:
        return SpanModel()
    model = _fit_trees(formats)
    features = [F.col(name) for name in (*_FEATURES, "kind")]
    score = F.when(F.col("first_half"), _fit_trees(formats.where("not first_half")).score(features)).otherwise(
        _fit_trees(formats.where("first_half")).score(features))
    step = F.floor((F.tanh(score) + 1) / 2 * STEPS)
    counts = (formats.groupBy("kind", step.alias("step"))
              .agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("strict")).collect())
    for kind in range(len(KINDS)):
        n = strict = 0
        for row in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["step"]):
            n, strict = n + row["n"], strict + row["strict"]
            if strict >= PRECISION * n:
                model.thresholds[kind] = row["step"] / STEPS
    return model


def all_spans(text: Column, strict: Column, model: SpanModel) -> Column:
    """``strict`` spans and the proposals that the model adds, by place."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def scored(span: Column) -> Column:
        features = F.array(*_features(span).values(), span["kind"].cast("double"))
        score = _bound(features, lambda f: model.score([f[i] for i in range(len(_FEATURES) + 1)]))
        return F.struct((~_strict_alone(span)).alias("wider"), (-(F.tanh(score) + 1) / 2).alias("cost"),
                        (span["start"] - span["end"]).alias("shortness"),
                        F.struct(*[span[name].alias(name) for name in ("start", "end", "kind", "found")]).alias("span"))

    def passes(found: Column) -> Column:
        least = F.lit(2.0)
        for kind, threshold in model.thresholds.items():
            least = F.when(found["span"]["kind"] == kind, threshold).otherwise(least)
        return -found["cost"] >= F.when(found["wider"], least).otherwise(F.least(least, F.lit(STRICT_SCORE)))

    free = F.filter(proposed_spans(text), lambda span: ~F.exists(strict, lambda s: overlap(s, span)))
    best_first = F.array_sort(F.filter(F.transform(free, scored), passes))
    added = F.aggregate(best_first, F.array().cast(f"array<{SPAN}>"), lambda kept, found: F.when(
        F.exists(kept, lambda s: overlap(s, found["span"])), kept).otherwise(F.concat(kept, F.array(found["span"]))))
    return F.array_sort(F.concat(strict, added))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.transform(
        spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
        lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, named by its kind."""
    names = F.array(*map(F.lit, KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("<"), F.get(names, s["kind"]), F.lit(">")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["parts"], F.array(gap, F.coalesce(mark, F.lit("")))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the names of its kinds."""
    text = F.col("row.text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = (rows.withColumn("strict", strict_spans(text))
             .withColumn("spans", all_spans(text, F.col("strict"), model)))
    changed = F.when(F.size("spans") > 0, redacted(text, F.col("spans"))).otherwise(text)
    return found.withColumn("row", F.col("row").withField("text", changed)).select("row.*")
