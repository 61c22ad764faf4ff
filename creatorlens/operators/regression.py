"""Linear, ridge and nearest-neighbour ROAS models, fitted and validated on Spark.

Fitting never brings rows to the driver:

* ``fit_linear`` reduces the design matrix with a tall-skinny QR: every task
  folds its rows into a small triangular factor, and the driver combines one
  factor per task. The minimum-norm least-squares solution is then taken from
  the singular values of that factor, which equal those of the full design.
* ``fit_ridge`` aggregates XᵀX and Xᵀy with Spark sums and solves the small
  penalized system.
* Leave-one-out refits send the moment matrix of all rows (features ×
  features) to the tasks. Least squares takes held-out predictions from the
  full fit and each row's leverage; other folds are solved in stacked calls
  from the moments less the held-out row. Every result is exact.
* Leave-one-out nearest neighbours group rows into cells around pivots and skip
  cells that distance bounds rule out. Every result is exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.operators.features import (
    CATEGORICAL_FEATURES,
    LINEAR_MODEL,
    NUMERIC_FEATURES,
    Encoder,
    fit_encoder,
    labelled,
)
from creatorlens.session import materialize

PINV_CUTOFF = 1e-10


def design_frame(train: DataFrame, encoder: Encoder) -> DataFrame:
    """campaign_id, design vector ``x`` and label ``y`` per labelled training row."""
    return labelled(train).select("campaign_id", F.array(*encoder.design()).alias("x"),
                                  F.col("label_roas").cast("double").alias("y"))


# Least squares -------------------------------------------------------------

def _qr_reduce(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    r, n = np.zeros((0, width)), 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        block = np.column_stack([np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy()])
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
        n += len(pdf)
    if r.shape[0]:
        yield pd.DataFrame({"r": [r.ravel().tolist()], "rows": [r.shape[0]], "n": [n]})


def tsqr(design: DataFrame, p: int) -> tuple[np.ndarray, int]:
    """Upper-triangular factor R of [X | y] and the row count.

    Each task folds its rows into one small factor; the driver combines one
    factor per task.
    """
    width = p + 1
    parts = design.mapInPandas(lambda it: _qr_reduce(it, width), "r array<double>, rows int, n long").collect()
    stacked = np.vstack([np.asarray(row.r).reshape(row.rows, width) for row in parts])
    return np.linalg.qr(stacked, mode="r"), int(sum(row.n for row in parts))


def fit_linear(train: DataFrame, encoder: Encoder | None = None) -> tuple[Encoder, np.ndarray]:
    """Minimum-norm least squares on the encoded training rows."""
    encoder = encoder or fit_encoder(labelled(train))
    p = len(encoder.names)
    design = design_frame(train, encoder)
    r, n = tsqr(design, p)
    a, c = r[:p, :p], r[:p, p]
    coef, *_ = np.linalg.lstsq(a, c, rcond=np.finfo(float).eps * max(n, p))
    return encoder, coef


def _moment_reduce(batches: Iterator[pd.DataFrame], p: int) -> Iterator[pd.DataFrame]:
    m, v, n = np.zeros((p, p)), np.zeros(p), 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        x = np.vstack(pdf["x"].to_numpy())
        y = pdf["y"].to_numpy(dtype=float)
        m += x.T @ x
        v += x.T @ y
        n += len(pdf)
    if n:
        yield pd.DataFrame({"m": [m.ravel().tolist()], "v": [v.tolist()], "n": [n]})


def moments(design: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray, int]:
    """XᵀX, Xᵀy and the row count: one features × features partial per task, summed on the driver."""
    parts = design.mapInPandas(lambda it: _moment_reduce(it, p),
                               "m array<double>, v array<double>, n long").collect()
    m = sum((np.asarray(r.m).reshape(p, p) for r in parts), np.zeros((p, p)))
    v = sum((np.asarray(r.v) for r in parts), np.zeros(p))
    return m, v, int(sum(r.n for r in parts))


def ridge_solve(g: np.ndarray, h: np.ndarray, alpha: float) -> np.ndarray:
    """Coefficients under a penalty on all but the first one.

    The intercept is eliminated first; what is left is symmetric and is solved
    along its eigenvectors, where directions without any weight get none.
    """
    lead = g[0, 1:] / g[0, 0]
    values, vectors = np.linalg.eigh(g[1:, 1:] - np.outer(lead, g[0, 1:]))
    weight = values + alpha
    usable = weight > PINV_CUTOFF * max(weight.max(initial=0.0), 1e-300)
    along = vectors.T @ (h[1:] - lead * h[0])
    slopes = vectors @ np.where(usable, along / np.where(usable, weight, 1.0), 0.0)
    return np.concatenate([[h[0] / g[0, 0] - lead @ slopes], slopes])


def fit_ridge(train: DataFrame, alpha: float = 1.0, encoder: Encoder | None = None) -> tuple[Encoder, np.ndarray]:
    """Solve (XᵀX + αD)b = Xᵀy with D the identity except 0 at the intercept."""
    encoder = encoder or fit_encoder(labelled(train))
    m, v, _ = moments(design_frame(train, encoder), len(encoder.names))
    return encoder, ridge_solve(m, v, alpha)


def coefficient_frame(spark: SparkSession, encoder: Encoder, coef: np.ndarray) -> DataFrame:
    rows = [(i, name, float(b)) for i, (name, b) in enumerate(zip(encoder.names, coef))]
    return spark.createDataFrame(rows, "position int, name string, coefficient double")


# Leave-one-out refits -------------------------------------------------------

#: Folds that are solved in one stacked call.
FOLDS = 500
#: From this leverage on, a row alone decides part of the fit, so its fold is solved anew.
DECISIVE = 0.999


def fold_predictions(x: np.ndarray, y: np.ndarray, m: np.ndarray, v: np.ndarray, n: int, encoder: Encoder,
                     alpha: float) -> np.ndarray:
    """Prediction for each row of ``x`` by a fit to all ``n`` training rows but itself.

    ``m`` and ``v`` are the moments of all rows. Leaving a row out and
    standardizing the others again is a linear map of the design, so each
    fold's normal equations follow from the moments; levels that only the
    held-out row has fall away.
    """
    k = len(encoder.numeric)
    scale = np.asarray(encoder.stds, dtype=float)
    numeric, levels = np.arange(1, 1 + k), np.arange(1 + k, x.shape[1])
    others = m - x[:, :, None] * x[:, None, :]
    mean = others[:, 0, numeric] / (n - 1)
    square = others[:, numeric, numeric] / (n - 1)
    variance = square - mean ** 2
    spread = scale * np.sqrt(np.clip(variance, 0.0, None))
    constant = (variance <= 1e-12 * (square + mean ** 2 + 1e-300)) | (spread == 0)
    factor = scale / np.where(constant, 1.0, spread)
    change = np.zeros_like(others)
    change[:, 0, 0] = 1.0
    change[:, numeric, numeric] = factor
    change[:, numeric, 0] = -mean * factor
    change[:, levels, levels] = others[:, 0, levels] > 0.5
    penalty = alpha * np.diag(np.arange(x.shape[1]) > 0)
    inverse = np.linalg.pinv(change @ others @ change.transpose(0, 2, 1) + penalty, rcond=PINV_CUTOFF, hermitian=True)
    coefficients = inverse @ change @ (v - x * y[:, None])[:, :, None]
    return (change @ x[:, :, None] * coefficients).sum(axis=(1, 2))


def loo_regression(train: DataFrame, model: str = "linear", alpha: float = 1.0) -> DataFrame:
    """Held-out prediction per training row, encoder and model refitted without the row.

    Least squares needs no refit where a row's leverage is below 1: the
    held-out residual is the full fit's residual over one minus the leverage.
    """
    encoder = fit_encoder(labelled(train))
    design = design_frame(train, encoder)
    # The moments are features × features: their size does not grow with the rows.
    m, v, n = moments(design, len(encoder.names))
    if n < 2:
        raise ValueError("leave-one-out needs at least 2 training rows")
    inverse = np.linalg.pinv(m, rcond=PINV_CUTOFF, hermitian=True)

    def predict(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if model == "ridge":
            return fold_predictions(x, y, m, v, n, encoder, alpha)
        leverage = ((x @ inverse) * x).sum(axis=1)
        decisive = leverage >= DECISIVE
        held_out = y - (y - x @ (inverse @ v)) / np.where(decisive, 1.0, 1 - leverage)
        held_out[decisive] = fold_predictions(x[decisive], y[decisive], m, v, n, encoder, 0.0)
        return held_out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), FOLDS):
                pdf = batch.iloc[start: start + FOLDS]
                y = pdf["y"].to_numpy(dtype=float)
                yield pd.DataFrame({"campaign_id": pdf["campaign_id"].to_numpy(), "actual_roas": y,
                                    "predicted_roas": predict(np.vstack(pdf["x"].to_numpy()), y)})

    return design.mapInPandas(run, "campaign_id string, actual_roas double, predicted_roas double")


# Leave-one-out nearest neighbours ------------------------------------------------

#: Distinct feature vectors in a cell, about.
KNN_BLOCK = 1024
# Squared distances are compared at this many decimals, so rounding noise never breaks a tie.
TIE_DECIMALS = 9
_NEAR = "array<struct<dist:double,id:string,y:double>>"


@dataclass(frozen=True)
class FoldDistance:
    """Squared distances as each held-out row's fold sees them, for vectors of numerics followed by level flags.

    A fold is scaled by its own standard deviations (the held-out row removed).
    A differing level adds 2, or 1 when the held-out row's level is absent from the fold.
    """

    scale: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    rows: int
    #: Column ranges of the level flags, and how many rows have each level.
    levels: tuple[tuple[int, int], ...]
    level_rows: np.ndarray

    @property
    def plain(self) -> np.ndarray:
        """Weights of the columns before any row is held out and any level counts twice."""
        return np.concatenate([np.ones(len(self.scale)), np.full(len(self.level_rows), 0.5)])

    def weights(self, x: np.ndarray) -> np.ndarray:
        k, n = len(self.scale), self.rows
        z, flags = x[:, :k], x[:, k:]
        mean, square = (self.sums - z) / (n - 1), (self.squares - z * z) / (n - 1)
        var = square - mean ** 2
        deviation = self.scale * np.sqrt(np.clip(var, 0.0, None))
        constant = (var <= 1e-12 * (square + mean ** 2 + 1e-300)) | (deviation == 0)
        found = [(self.scale / np.where(constant, 1.0, deviation)) ** 2]
        for start, end in self.levels:
            shared = flags[:, start:end] @ (self.level_rows[start:end] > 1)
            found.append(np.repeat(np.where(shared > 0, 1.0, 0.5)[:, None], end - start, axis=1))
        return np.concatenate(found, axis=1)

    def between(self, x: np.ndarray, others: np.ndarray) -> np.ndarray:
        weight, total = self.weights(x), np.zeros((len(x), len(others)))
        for j in range(x.shape[1]):
            total += weight[:, j, None] * (x[:, j, None] - others[:, j]) ** 2
        return np.round(total, TIE_DECIMALS)


@dataclass(frozen=True)
class Cells:
    """Space cut into cells: each vector belongs to its nearest pivot, and a cell reaches as far as its farthest vector."""

    pivots: np.ndarray
    distance: FoldDistance
    reach: np.ndarray | None = None

    def _to_pivots(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros((len(x), len(self.pivots)))
        for j, weight in enumerate(self.distance.plain):
            total += weight * (x[:, j, None] - self.pivots[:, j]) ** 2
        return np.sqrt(total)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and the distance to its pivot."""
        away = self._to_pivots(x)
        cell = away.argmin(axis=1)
        return cell, away[np.arange(len(x)), cell]

    def worth_visiting(self, x: np.ndarray, cell: int, limit: np.ndarray, wanted: int) -> np.ndarray:
        """Which other cells may hold a vector within ``limit`` (squared) of each vector of ``cell``.

        The triangle inequality and the plane halfway between two pivots bound
        the distance to a cell from below. Pivots are vectors themselves, so the
        ``wanted`` nearest ones bound the limit too.
        """
        away = self._to_pivots(x)
        if len(self.pivots) >= wanted:
            limit = np.minimum(limit, np.partition(self.distance.between(x, self.pivots), wanted - 1, axis=1)[:, wanted - 1])
        apart = self._to_pivots(self.pivots[cell: cell + 1])[0]
        apart[cell] = 1.0
        halfway = (away ** 2 - away[:, cell, None] ** 2) / (2 * apart)
        least = np.maximum(np.maximum(away - self.reach, halfway), 0.0)
        # A fold may weigh a column less than the cells do.
        shrunk = (self.distance.weights(x) / self.distance.plain).min(axis=1)
        open_cells = shrunk[:, None] * least ** 2 <= (limit * (1 + 1e-9) + 1e-8)[:, None]
        open_cells[:, cell] = False
        return open_cells


def _nearest(distance: FoldDistance, x: np.ndarray, spots: pd.DataFrame, wanted: int) -> tuple[list, np.ndarray]:
    """The ``wanted`` nearest rows of ``spots`` for each vector, ties to the smaller id, and the last one's distance."""
    held = sorted((r["id"], k, r["y"]) for k, near in enumerate(spots["near"]) for r in near)
    at = np.array([k for _, k, _ in held])
    found = distance.between(x, np.vstack(spots["x"].to_numpy()))[:, at]
    best = np.argsort(found, axis=1, kind="stable")[:, :wanted]
    dist = np.take_along_axis(found, best, axis=1)
    lists = [[{"dist": d, "id": held[k][0], "y": held[k][2]} for d, k in zip(*row)] for row in zip(dist.tolist(), best.tolist())]
    return lists, dist[:, -1] if len(held) >= wanted else np.full(len(x), np.inf)


def loo_knn(train: DataFrame, k: int = 5, block: int = KNN_BLOCK) -> DataFrame:
    """Mean label of the k nearest other rows in each held-out row's fold encoding (see ``FoldDistance``).

    Ties in distance go to the smaller campaign id. The search is exact: rows
    with equal features share one search, which keeps only the k + 1 smallest
    ids of each distinct vector. Distinct vectors are grouped into cells around
    pivots. Each is compared with its own cell first, then only with cells
    that may hold a nearer one. Cells grow with the square root of the
    vectors once there are more than ``block`` squared.
    """
    rows = materialize(labelled(train).select("campaign_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "label_roas"), "rows")
    encoder = fit_encoder(rows)
    width = len(encoder.numeric)
    base = rows.select("campaign_id", F.array(*encoder.design()[1:]).alias("x"), F.col("label_roas").cast("double").alias("y"))
    totals = base.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(
        F.count("*"), F.sum("v"), F.sum(F.col("v") * F.col("v"))).orderBy("at").collect()
    n = totals[0][1] if totals else 0
    sums, squares = (np.array([r[i] for r in totals]) for i in (2, 3))
    if n < 2:
        raise ValueError("leave-one-out needs at least 2 training rows")
    kk = min(k, n - 1)
    ends = np.cumsum([len(encoder.vocab[c]) for c in encoder.categorical]).tolist()
    distance = FoldDistance(np.asarray(encoder.stds, dtype=float), sums[:width], squares[:width], n,
                            tuple(zip([0, *ends], ends)), sums[width:])

    ranked = base.withColumn("_r", F.row_number().over(Window.partitionBy("x").orderBy("campaign_id")))
    spots = materialize(ranked.where(F.col("_r") <= kk + 1).groupBy("x").agg(
        F.sort_array(F.collect_list(F.struct(F.col("campaign_id").alias("id"), "y"))).alias("near")), "spots")
    count = spots.count()
    pivots = spots.select("x").orderBy(F.xxhash64("x")).limit(math.ceil(min(count / block, math.sqrt(count)))).collect()
    found = _search(spots, Cells(np.array([r.x for r in pivots]), distance), kk + 1, block)

    others = F.slice(F.filter("found", lambda r: r["id"] != F.col("campaign_id")), 1, kk)
    mean = F.aggregate(others, F.lit(0.0), lambda total, r: total + r["y"]) / F.size(others)
    return base.join(found, "x").select("campaign_id", F.col("y").alias("actual_roas"), mean.alias("predicted_roas"))


def _search(spots: DataFrame, cells: Cells, wanted: int, block: int) -> DataFrame:
    """Each distinct vector ``x`` with its ``wanted`` nearest rows, itself included, as ``found``."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                cell, away = cells.place(np.vstack(pdf["x"].to_numpy()))
                yield pdf.assign(cell=cell, away=away)

    near = "near array<struct<id:string,y:double>>"
    placed = materialize(spots.mapInPandas(place, f"x array<double>, {near}, cell int, away double"), "cells")
    reach = np.zeros(len(cells.pivots))
    for cell, away in placed.groupBy("cell").agg(F.max("away")).collect():
        reach[cell] = away
    cells = replace(cells, reach=reach)

    def at_home(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for start in range(0, len(pdf), KNN_BLOCK):
            part = pdf.iloc[start: start + KNN_BLOCK]
            x = np.vstack(part["x"].to_numpy())
            lists, limit = _nearest(cells.distance, x, pdf, wanted)
            visits = cells.worth_visiting(x, int(pdf["cell"].iloc[0]), limit, wanted)
            parts.append(pd.DataFrame({"x": part["x"], "found": lists, "visits": [np.flatnonzero(v) for v in visits]}))
        return pd.concat(parts)

    home = placed.groupBy("cell").applyInPandas(at_home, f"x array<double>, found {_NEAR}, visits array<int>")
    if len(cells.pivots) == 1:
        return home.select("x", "found")
    home = materialize(home, "home")

    def abroad(visitors: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"x": [], "found": []})]
        for start in range(0, len(visitors), KNN_BLOCK):
            part = visitors.iloc[start: start + KNN_BLOCK]
            lists, _ = _nearest(cells.distance, np.vstack(part["x"].to_numpy()), hosts, wanted)
            parts.append(pd.DataFrame({"x": part["x"], "found": lists}))
        return pd.concat(parts)

    # A cell with many visitors is copied, so that each copy serves a bounded number of them.
    visits = home.select("x", F.explode("visits").alias("cell"))
    copies = visits.groupBy("cell").agg(F.ceil(F.count("*") / (16 * block)).cast("int").alias("copies"))
    visitors = visits.join(copies, "cell").select("x", "cell", F.pmod(F.xxhash64("x"), "copies").cast("int").alias("copy"))
    hosts = placed.join(copies, "cell").select("x", "near", "cell", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    away = visitors.groupBy("cell", "copy").cogroup(hosts.groupBy("cell", "copy")).applyInPandas(
        abroad, f"x array<double>, found {_NEAR}")
    return home.select("x", "found").unionByName(away).groupBy("x").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, wanted).alias("found"))


# Saved model ------------------------------------------------------------------

def model_document(name: str, encoder: Encoder, coef: np.ndarray) -> str:
    return json.dumps({"model_name": name, "feature_names": encoder.names,
                       "transform": encoder.to_dict(), "coefficients": [float(b) for b in coef]})


def save_model(spark: SparkSession, path: str, name: str, encoder: Encoder, coef: np.ndarray) -> None:
    """Write the model (name, encoder, coefficients) as one JSON document through Spark."""
    doc = model_document(name, encoder, coef)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str, expected_name: str = LINEAR_MODEL) -> tuple[Encoder, np.ndarray]:
    """Read a saved model and refuse it unless it carries the expected name."""
    doc = json.loads(spark.read.text(path).first().value)
    if doc.get("model_name") != expected_name:
        raise ValueError(f"model {doc.get('model_name')!r} is not {expected_name!r}")
    return Encoder.from_dict(doc["transform"]), np.asarray(doc["coefficients"], dtype=float)


def score_linear(scoring: DataFrame, encoder: Encoder, coef: np.ndarray, name: str = LINEAR_MODEL,
                 places: int = 6) -> DataFrame:
    """Each campaign's newest scoring row times the coefficients, as one Column expression."""
    w = Window.partitionBy("campaign_id").orderBy(F.col("scoring_snapshot_date").desc())
    newest = scoring.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    pred = F.lit(0.0)
    for term, b in zip(encoder.design(), coef):
        pred = pred + term * F.lit(float(b))
    return newest.select("campaign_id", F.lit(name).alias("model_name"),
                         F.round(pred, places).alias("predicted_roas"))


__all__ = ["NUMERIC_FEATURES", "CATEGORICAL_FEATURES", "fit_linear", "fit_ridge", "loo_regression", "loo_knn",
           "save_model", "load_model", "score_linear", "coefficient_frame", "moments", "tsqr"]
