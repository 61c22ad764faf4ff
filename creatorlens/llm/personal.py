"""Personal data in texts: high-recall candidates, boosted trees that judge them, and redaction.

Strict patterns with checks (Luhn digits, address ranges, digit counts) give
the certain spans. Looser patterns propose further spans: runs of digits and
separators, and addresses with letters of any script. Gradient-boosted trees
for phone and card numbers learn from the certain ones, rewritten as people also
write them (without plus sign or country code, with other separators), against
ordinary numbers. Accepted proposals are added, also where they widen a certain
span. Certain spans always stay.

Everything runs as DataFrame expressions. Positions count code points.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The patterns find the same leftmost matches as their plain forms; possessive runs and the
#: look-behind only spare the matcher hopeless starts within a run.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A run of digits starts outside words and ends before an IP address; long unbroken numbers also count alone.
LOOSE_PATTERNS = {
    "number": (r"(?:[+(]|(?<![\p{L}\p{N}_]))[0-9](?:(?! {1,2}[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))[ ().-]{0,2}[0-9])++"
               r"(?![\p{L}_])"),
    "solid": r"(?<![\p{L}\p{N}_])[0-9]{14,19}+(?![\p{L}\p{N}_])",
    "email": (r"(?:\G|(?<![\p{L}\p{M}\p{N}._%+-]))[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]++"
              r"(?:\.[\p{L}\p{M}\p{N}-]++)++"),
}
#: Words before a span that announce personal data.
CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|card|visa|account|mail|contact|address|host|ip)\W{0,3}$"
CONTEXT_CHARS = 24
SPANS = "array<struct<start:int,end:int,kind:string,text:string>>"
#: Features are small integers, so the training table is bounded at any size of corpus.
FEATURES = ("digits", "groups", "last", "plus", "parens", "dots", "luhn", "context")
#: Features that make up the layout of a number. A layout is usual from this share of a kind's examples on.
LAYOUT = ("digits", "groups", "last", "parens", "luhn")
USUAL = 0.01


#: Spans are handled in blocks of this many, so that long texts don't take quadratic time.
BLOCK = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; one empty array if it has none."""
    return _once(items, lambda held: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(held) - 1, F.lit(0)), F.lit(BLOCK)), lambda k: F.slice(held, k + 1, BLOCK)))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their positions, from the matches and the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def add(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(held["spans"], span).alias("spans"))

    parts = F.arrays_zip(found.alias("match"), gaps.alias("gap"))
    # Positions count from the start of a block first.
    blocks = F.transform(_blocks(parts), lambda block: F.aggregate(
        block, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add))

    def shift(held: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + held["at"]).alias("start"), (s["end"] + held["at"]).alias("end"), s["kind"].alias("kind"),
            s["text"].alias("text")))
        return F.struct((held["at"] + block["at"]).alias("at"), F.array_append(held["blocks"], moved).alias("blocks"))

    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks")), shift,
                       lambda held: F.flatten(held["blocks"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(spans: Column, kind: str) -> Column:
    """The spans that pass their kind's check."""
    def passes(span: Column) -> Column:
        digits = F.length(_digits(span["text"]))
        if kind == "ip":
            return F.forall(F.split(span["text"], r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
        if kind == "card":
            return digits.between(14, 19) & F.call_function("luhn_check", _digits(span["text"]))
        return digits.between(10, 15)

    return spans if kind == "email" else F.filter(spans, passes)


def strict_spans(text: Column) -> Column:
    """Certain spans of all kinds, ordered by start, then kind as listed in KINDS."""
    none = F.array().cast(SPANS)
    needs = {"email": "@", "ip": ".", "card": None, "phone": "+"}
    parts = []
    for kind in KINDS:
        spans = _valid(_matches(text, STRICT_PATTERNS[kind], kind), kind)
        likely = text.rlike("[0-9]") if needs[kind] is None else F.contains(text, F.lit(needs[kind]))
        parts.append(F.when(likely, spans).otherwise(none))
    return _ordered(F.concat(*parts))


def _ordered(spans: Column) -> Column:
    """Spans by start, kind as listed, then end."""
    rank = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"),
                                                  s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _features(text: Column, span: Column) -> dict[str, Column]:
    found, digits = span["text"], _digits(span["text"])
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                         F.least(span["start"], F.lit(CONTEXT_CHARS)))
    groups = F.length(F.regexp_replace(F.regexp_replace(found, "[0-9]+", "9"), "[^9]", ""))
    return {
        "digits": F.least(F.length(digits), F.lit(20)),
        "groups": F.least(groups, F.lit(4)),
        "last": F.least(F.length(F.regexp_extract(found, "[0-9]*$", 0)), F.lit(5)),
        "plus": F.startswith(found, F.lit("+")).cast("int"),
        "parens": F.contains(found, F.lit("(")).cast("int"),
        "dots": F.least(F.length(found) - F.length(F.replace(found, F.lit("."), F.lit(""))), F.lit(4)),
        "luhn": F.coalesce((F.length(digits) >= 14) & F.call_function("luhn_check", digits), F.lit(False)).cast("int"),
        "context": before.rlike(CONTEXT).cast("int"),
    }


def _described(text: Column, spans: Column, certain: Column) -> Column:
    """Spans with their kind, features, and whether they overlap a certain span or lie inside one."""
    def bounded(block: Column) -> Column:
        return F.struct(F.array_min(F.transform(block, lambda c: c["start"])).alias("start"),
                        F.array_max(F.transform(block, lambda c: c["end"])).alias("end"), block.alias("spans"))

    def meets(blocks: Column, s: Column, test: Callable[[Column], Column]) -> Column:
        return F.exists(blocks, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]) & F.exists(b["spans"], test))

    def describe(s: Column, blocks: Column) -> Column:
        features = _features(text, s)
        number = F.when((features["plus"] == 0) & (features["digits"] >= 14), "card").otherwise("phone")
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
            F.when(s["kind"] == "email", "email").otherwise(number).alias("kind"),
            *(c.cast("int").alias(name) for name, c in features.items()),
            F.coalesce(meets(blocks, s, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])), F.lit(False)).alias("overlaps"),
            F.coalesce(meets(blocks, s, lambda c: (c["start"] <= s["start"]) & (s["end"] <= c["end"])), F.lit(False)).alias("inside"))

    return _once(F.transform(_blocks(certain), bounded), lambda blocks: F.transform(spans, lambda s: describe(s, blocks)))


def loose_spans(text: Column, certain: Column) -> Column:
    """Proposed spans with their features."""
    some = F.when(text.rlike("[0-9@]"), F.concat(*(
        _matches(text, p, "email" if k == "email" else "number") for k, p in LOOSE_PATTERNS.items())))
    wide = F.filter(F.coalesce(some, F.array().cast(SPANS)),
                    lambda s: (s["kind"] == "email") | (F.length(_digits(s["text"])) >= 7))
    return _described(text, F.array_distinct(wide), certain)


def _rewritten(certain: Column) -> Column:
    """Certain phone and card numbers in the forms that people also write them in."""
    def forms(span: Column) -> Column:
        text = span["text"]
        unsigned = F.replace(text, F.lit("+"), F.lit(""))
        national = F.regexp_replace(text, r"^\+[0-9]{1,3}(?:[ .-]+|(?=\())", "")
        plain = F.regexp_replace(national, "[()]", "")
        phone = F.array(text, unsigned, F.concat(F.lit("00"), unsigned), national,
                        *(F.regexp_replace(plain, "[ .-]+", mark) for mark in "-."))
        written = F.when(span["kind"] == "phone", phone).otherwise(F.array(text, F.regexp_replace(text, "[ -]", ".")))
        return F.transform(written, lambda t: F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), t.alias("text")))

    return F.flatten(F.transform(F.filter(certain, lambda c: c["kind"].isin("phone", "card")), forms))


@dataclass(frozen=True)
class Judge:
    """Boosted trees of depth two: (feature, limit, then (feature, limit, value at most, value above) on each side)."""

    base: float
    trees: tuple
    threshold: float
    layouts: tuple = ()

    def score(self, row: dict[str, int]) -> float:
        total = self.base
        for name, limit, below, above in self.trees:
            inner, cut, low, high = below if row[name] <= limit else above
            total += low if row[inner] <= cut else high
        return total

    def column(self, span: Column) -> Column:
        total = F.lit(self.base)
        for name, limit, below, above in self.trees:
            sides = [F.when(span[f] <= cut, low).otherwise(high) for f, cut, low, high in (below, above)]
            total = total + F.when(span[name] <= limit, sides[0]).otherwise(sides[1])
        return total

    def accepts(self, span: Column) -> Column:
        """Whether a span has a usual layout and reaches the threshold."""
        if not self.layouts or not math.isfinite(self.threshold):
            return F.lit(False)
        layout = F.concat_ws(" ", *(span[name].cast("string") for name in LAYOUT))
        return layout.isin(*self.layouts) & (self.column(span) >= self.threshold - 1e-9)


def _split(rows: list[tuple[dict, float, float]]) -> tuple[float, str, int, float, float]:
    """The cut of one feature that lowers the loss most; rows hold features, gradient and curvature."""
    total_g, total_h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (0.0, FEATURES[0], 99, total_g / (total_h + 1), 0.0)
    for name in FEATURES:
        for limit in sorted({r[0][name] for r in rows})[:-1]:
            g = sum(r[1] for r in rows if r[0][name] <= limit)
            h = sum(r[2] for r in rows if r[0][name] <= limit)
            gain = g * g / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
            if gain > best[0] + 1e-9:
                best = (gain, name, limit, g / (h + 1), (total_g - g) / (total_h - h + 1))
    return best


def fit_judge(table: list[tuple[dict, int, int]], trees: int = 24, rate: float = 0.4, precision: float = 0.995) -> Judge:
    """Boost trees on counts of (features, certain, other) and set the threshold.

    The threshold is the lowest log-odds at or above which at least
    ``precision`` of the proposed spans are certain ones.
    """
    certain, other = sum(r[1] for r in table), sum(r[2] for r in table)
    if not certain:
        return Judge(0.0, (), math.inf)
    judge = Judge(math.log((certain + 1) / (other + 1)), (), math.inf)
    scores = [judge.base] * len(table)
    grown = []
    for _ in range(trees):
        rows = []
        for (features, yes, no), score in zip(table, scores):
            chance = 1 / (1 + math.exp(-score))
            rows.append((features, yes - (yes + no) * chance, (yes + no) * chance * (1 - chance)))
        _, name, limit, _, _ = _split(rows)
        sides = []
        for part in ([r for r in rows if r[0][name] <= limit], [r for r in rows if r[0][name] > limit]):
            _, inner, cut, low, high = _split(part) if part else (0, name, 99, 0.0, 0.0)
            sides.append((inner, cut, rate * max(-4.0, min(4.0, low)), rate * max(-4.0, min(4.0, high))))
        tree = (name, limit, *sides)
        grown.append(tree)
        step = Judge(0.0, (tree,), 0.0)
        scores = [s + step.score(r[0]) for s, r in zip(scores, table)]
    judge = Judge(judge.base, tuple(grown), math.inf)
    yes = no = 0
    threshold = math.inf
    ranked = sorted(((judge.score(f), a, b) for f, a, b in table), key=lambda r: -r[0])
    for k, (score, a, b) in enumerate(ranked):
        yes, no = yes + a, no + b
        if (k + 1 == len(ranked) or ranked[k + 1][0] < score) and yes >= precision * (yes + no):
            threshold = score
    return Judge(judge.base, judge.trees, threshold)


def train_judges(docs: DataFrame) -> dict[str, Judge]:
    """A judge with a threshold of its own for phone and for card numbers, from all documents' spans.

    Grouped numbers in a usual layout of certain ones may be personal data
    themselves, so they don't count as ordinary. Plain runs of digits do:
    times, order numbers and the like have every length that phones have.
    """
    text, certain = F.col("text"), F.col("certain")
    ordinary = F.filter(loose_spans(text, certain), lambda s: ~s["overlaps"] & (s["kind"] != "email"))
    counted = (docs.where(text.rlike("[0-9]")).select("text", strict_spans(text).alias("certain"))
               .select(F.explode(F.concat(
                   F.transform(_described(text, _rewritten(certain), certain), lambda s: F.struct(s.alias("s"), F.lit(1).alias("yes"))),
                   F.transform(ordinary, lambda s: F.struct(s.alias("s"), F.lit(0).alias("yes"))))).alias("e"))
               .groupBy(F.col("e.s.kind").alias("kind"), *(F.col(f"e.s.{name}").alias(name) for name in FEATURES))
               .agg(F.count_if(F.col("e.yes") == 1).alias("yes"), F.count_if(F.col("e.yes") == 0).alias("no")))
    rows, judges = counted.collect(), {}
    for kind in ("phone", "card"):
        cells = defaultdict(lambda: [0, 0])
        for r in (r for r in rows if r["kind"] == kind):
            cells[tuple(r[name] for name in FEATURES)][0] += r["yes"]
            cells[tuple(r[name] for name in FEATURES)][1] += r["no"]
            if r["context"]:  # the same number may stand without an announcing word
                cells[tuple(0 if name == "context" else r[name] for name in FEATURES)][0] += r["yes"]
        table = [(dict(zip(FEATURES, values)), yes, no) for values, (yes, no) in sorted(cells.items())]
        layouts = [" ".join(str(f[name]) for name in LAYOUT) for f, _, _ in table]
        examples = Counter()
        for layout, (_, yes, _) in zip(layouts, table):
            examples[layout] += yes
        usual = {k for k, n in examples.items() if n and n >= USUAL * examples.total()}
        judge = fit_judge([(f, yes, 0 if layout in usual and f["groups"] > 1 else no)
                           for layout, (f, yes, no) in zip(layouts, table)])
        judges[kind] = replace(judge, layouts=tuple(sorted(usual)))
    return judges


def find_personal_data(docs: DataFrame, judges: dict[str, Judge] | None = None) -> DataFrame:
    """``docs`` with certain_spans and personal_spans (those and the added ones), ordered by start.

    A span has start, end (exclusive), kind and text. An added span may
    contain a certain one. Null and empty texts have no spans. Without
    ``judges`` they are trained on ``docs``.
    """
    judges = judges or train_judges(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("certain_spans", strict_spans(text))

    def accepted(s: Column) -> Column:
        fits = s["kind"] == "email"
        for kind, judge in judges.items():
            fits = fits | ((s["kind"] == kind) & judge.accepts(s))
        return ~s["inside"] & fits

    added = F.transform(F.filter(loose_spans(text, F.col("certain_spans")), accepted), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["text"].alias("text")))
    return found.withColumn("added_spans", F.when(text.rlike("[0-9@]"), added).otherwise(F.array().cast(SPANS))).withColumn(
        "personal_spans", F.when(F.size("added_spans") > 0, _ordered(F.concat("certain_spans", "added_spans")))
        .otherwise(F.col("certain_spans"))).drop("added_spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    def add(held: Column, span: Column) -> Column:
        apart = span["start"] >= held["at"]
        between = F.substring(text, held["at"] + 1, F.greatest(span["start"] - held["at"], F.lit(0)))
        mark = F.concat(between, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"),
                        F.when(apart, F.array_append(held["parts"], mark)).otherwise(held["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(spans, start, add, lambda held: F.concat(
        F.array_join(held["parts"], ""), F.substring(text, held["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def personal_data_digests(docs: DataFrame, judges: dict[str, Judge] | None = None) -> DataFrame:
    """Per document: how many certain spans of each kind it has, their digest, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs.select("doc_id", "text"), judges).select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed(F.col("certain_spans")), 256).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans"))
