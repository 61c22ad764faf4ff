"""Mixing of sources to target weights by iterative proportional fitting.

Token counts are summed per cell of source, language and topic. Raking scales
the cells until the weighted tokens meet the target share of every source,
language and topic at once; documents are then sampled with probabilities
proportional to their cell's weight. Everything runs as DataFrame expressions.
A small cell table is raked on the driver, a larger one by joins and sums.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.session import materialize

#: Kinds of text, the first match wins; the rest is "prose".
TOPIC_PATTERNS = {"tables": r" \| ", "licences": r"(?i)licen[sc]e|copyright", "contacts": r"@|\+[0-9]"}
DIMENSIONS = ("source", "lang", "topic")
#: Cells that are raked on the driver, at most.
DRIVER_CELLS = 10_000


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPIC_PATTERNS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return F.coalesce(topic, F.lit("prose"))


def tempered(shares: dict, power: float) -> dict:
    """Target shares between the natural ones (power 1) and equal ones (power 0)."""
    raised = {k: v ** power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: dict[tuple, float], targets: list[dict], tolerance: float = 1e-6, rounds: int = 500) -> dict[tuple, float]:
    """Weight of each cell so that weighted cells sum to the target share of each value in each dimension."""
    weights = dict.fromkeys(cells, 1 / max(sum(cells.values()), 1))
    for _ in range(rounds):
        worst = 0.0
        for d, target in enumerate(targets):
            sums = defaultdict(float)
            for key, mass in cells.items():
                sums[key[d]] += mass * weights[key]
            for key in cells:
                if sums[key[d]]:
                    weights[key] *= target.get(key[d], 0) / sums[key[d]]
            worst = max([worst, *(abs(target.get(v, 0) - s) for v, s in sums.items())])
        if worst < tolerance:
            break
    return weights


def calibrate(cells: dict[tuple, float], weights: dict[tuple, float], tokens: float) -> dict[tuple, float]:
    """Sampling probability of each cell, proportional to its weight and at most 1, to draw ``tokens`` on average."""
    def drawn(scale: float) -> float:
        return sum(mass * min(1.0, scale * weights[k]) for k, mass in cells.items())

    low, high = 0.0, 1.0
    tokens = min(tokens, sum(mass for k, mass in cells.items() if weights[k] > 0))
    while drawn(high) < tokens * (1 - 1e-9) and high < 1e300:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if drawn(middle) < tokens else (low, middle)
    return {k: min(1.0, high * weights[k]) for k in cells}


def _with_targets(totals: DataFrame, name: str, given: dict[str, float], power: float) -> DataFrame:
    """Each value of a dimension with its target share: a given one, or a part of what the given ones leave."""
    asked = F.from_json(F.lit(json.dumps({f"={k}": v for k, v in given.items()})), "map<string,double>")[F.col(name)]
    sums = totals.groupBy(name).agg(F.sum("tokens").cast("double").alias("tokens")).select(
        name, asked.alias("asked"), F.pow("tokens", F.lit(1.0 if given else power)).alias("part"))
    whole = sums.where("asked is null").agg(F.sum("part")).first()[0] or 1.0
    left = max(0.0, 1 - sum(given.values()))
    return sums.select(name, F.coalesce("asked", F.col("part") * (left / whole)).alias("target"), F.lit(1.0).alias("factor"))


def rake_table(totals: DataFrame, factors: dict[str, DataFrame], tolerance: float = 1e-6, rounds: int = 500) -> dict[str, DataFrame]:
    """As ``rake``, for any number of cells: a cell's weight is the product of its values' factors, which are written each time."""
    factors = {d: materialize(f, "factors") for d, f in factors.items()}
    for _ in range(rounds):
        worst = 0.0
        for d in DIMENSIONS:
            cells, mass = totals, F.col("tokens")
            for other in DIMENSIONS:
                if other != d:
                    cells = cells.join(factors[other].select(other, F.col("factor").alias(f"by_{other}")), other)
                    mass = mass * F.col(f"by_{other}")
            factors[d] = materialize(factors[d].join(cells.groupBy(d).agg(F.sum(mass).alias("mass")), d).select(
                d, "target", F.when(F.col("mass") > 0, F.col("target") / F.col("mass")).otherwise(0.0).alias("factor"),
                F.abs(F.col("target") - F.col("factor") * F.col("mass")).alias("miss")), "factors")
            worst = max(worst, factors[d].agg(F.max("miss")).first()[0])
        if worst < tolerance:
            break
    return factors


def _weighted(rows: DataFrame, factors: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """``rows`` with the weight of their cell; ``names`` has the column of each dimension."""
    weight = F.lit(1.0)
    for d, f in factors.items():
        rows = rows.join(f.select(F.col(d).alias(names[d]), F.col("factor").alias(f"mix_by_{d}")), names[d], "left")
        weight = weight * F.col(f"mix_by_{d}")
    return rows.withColumn("mix_weight", weight).drop(*(f"mix_by_{d}" for d in factors))


def calibrate_table(cells: DataFrame, tokens: float) -> float:
    """As ``calibrate``, for any number of cells (tokens, mix_weight): the scale from weights to probabilities."""
    scale, full = 0.0, -1
    while True:
        capped = F.col("mix_weight") * scale >= 1
        r = cells.where("mix_weight > 0").agg(
            F.count_if(capped).alias("full"), F.sum(F.when(capped, F.col("tokens")).otherwise(0)).alias("sure"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("tokens") * F.col("mix_weight"))).alias("open")).first()
        if r["full"] == full or not r["open"]:
            return scale
        full, scale = r["full"], max(scale, (tokens - r["sure"]) / r["open"])


def mix_sources(docs: DataFrame, keep: float = 0.7, power: float = 0.7, seed: int = 17,
                targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Sample ``docs`` so that sources, languages and topics come near their target shares of tokens.

    ``docs`` needs doc_id, text, source and lang and keeps all its columns.
    ``targets`` gives shares by column and value; by default the natural
    shares raised to ``power``, which damps dominant values. ``keep`` is the
    share of all tokens to draw. Adds mix_topic, mix_tokens, mix_weight (1:
    the natural share), mix_probability and mix_kept; rows are flagged, not
    dropped. Null sources and languages are values of their own. The draw
    depends on doc_id and ``seed`` only, so a repeated task repeats it.
    """
    value = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("mix_topic")}
    measured = docs.withColumns({
        "mix_topic": topic_of(F.col("text")),
        "mix_tokens": F.coalesce(F.length("text") - F.length(F.translate("text", " \n", "")), F.lit(0)) + 1})
    # Values are told apart from null by a leading mark.
    marked = {d: F.coalesce(F.concat(F.lit("="), c), F.lit("null")) for d, c in value.items()}
    # Written, so that the texts are read once for all sums over it.
    totals = materialize(measured.groupBy(*(c.alias(d) for d, c in marked.items())).agg(
        F.sum("mix_tokens").alias("tokens")), "cells")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = F.coalesce(draw < F.col("mix_probability"), F.lit(False))
    if totals.count() > DRIVER_CELLS:
        everything = float(totals.agg(F.sum("tokens")).first()[0])
        factors = rake_table(totals, {d: _with_targets(totals, d, (targets or {}).get(d, {}), power) for d in DIMENSIONS})
        scale = calibrate_table(_weighted(totals, factors, {d: d for d in DIMENSIONS}), keep * everything)
        names = {d: f"mix_{d}_value" for d in DIMENSIONS}
        return (_weighted(measured.withColumns({names[d]: c for d, c in marked.items()}), factors, names).drop(*names.values())
                .withColumns({"mix_probability": F.least(F.lit(1.0), F.col("mix_weight") * scale),
                              "mix_weight": F.col("mix_weight") * everything}).withColumn("mix_kept", kept))

    cells = {tuple(r[d] for d in DIMENSIONS): float(r["tokens"]) for r in totals.collect()}
    wanted = []
    for d, name in enumerate(DIMENSIONS):
        shares = defaultdict(float)
        for key, mass in cells.items():
            shares[key[d]] += mass
        given = {f"={k}": v for k, v in (targets or {}).get(name, {}).items()}
        rest = [k for k in shares if k not in given]
        left, size = max(0.0, 1 - sum(given.values())), sum(shares[k] for k in rest)
        wanted.append({**given, **{k: left * shares[k] / size for k in rest}} if given else tempered(shares, power))
    weights = rake(cells, wanted)
    everything = sum(cells.values())
    chances = calibrate(cells, weights, keep * everything)

    rows = [{"cell": "\x1f".join(k), "weight": weights[k] * everything, "chance": chances[k]} for k in cells]
    table = docs.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<cell string, weight double, chance double>>")).alias("c")).select(
        F.col("c.cell").alias("mix_cell"), F.col("c.weight").alias("mix_weight"), F.col("c.chance").alias("mix_probability"))
    return (measured.withColumn("mix_cell", F.concat_ws("\x1f", *(marked[d] for d in DIMENSIONS)))
            .join(F.broadcast(table), "mix_cell", "left").drop("mix_cell")
            .withColumn("mix_kept", kept))
