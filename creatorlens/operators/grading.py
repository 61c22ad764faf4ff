"""Grading of generated SQL by its recorded result rows.

Result rows are stored one per row and side (``expected``, ``actual``), each
a list of named cells that hold a number or a text. A case is checked in this
order, and its first failure counts: required SQL features, expected columns,
row count, values. Numbers match within a tolerance; texts and nulls exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import count_if
from creatorlens.session import materialize

CASE = ["run_id", "question_id"]
#: Numbers match if they differ by at most this, or by this share of the greater magnitude.
TOLERANCE, RELATIVE_TOLERANCE = 1e-6, 1e-9
#: Rows of each side that a graded case shows.
PREVIEW_ROWS = 3
#: What a statement must hold, case ignored, to have a required feature; other features are never lacking.
FEATURE_PATTERNS = {
    "limit": r"\blimit\s+\d+",
    "order_by": r"\border\s+by\b",
    "latest_snapshot_filter": r"max\s*\(\s*scoring_snapshot_date\s*\)",
}
#: Failure type of a case without result rows, by its status.
UNANSWERED = {"REFUSED": "answerable_refused", "BLOCKED": "validator_blocked"}


def _names(cells: Column) -> Column:
    return F.coalesce(F.transform(cells, lambda c: c["name"]), F.array().cast("array<string>"))


def _values(cells: Column, columns: Column) -> Column:
    """Number and text of each named column in a row; both null where the row lacks it."""
    def value(name: Column) -> Column:
        cell = F.try_element_at(F.filter(cells, lambda c: c["name"] == name), F.lit(1))
        return F.struct(cell["number"].alias("number"), cell["text"].alias("text"))
    return F.transform(columns, value)


def _apart(a: Column, b: Column) -> Column:
    """Whether two numbers differ by more than the tolerance."""
    return F.abs(a - b) > F.greatest(F.lit(TOLERANCE), RELATIVE_TOLERANCE * F.greatest(F.abs(a), F.abs(b)))


def _same(a: Column, b: Column) -> Column:
    both = a["number"].isNotNull() & b["number"].isNotNull()
    return F.when(both, (a["number"] == b["number"]) | ~_apart(a["number"], b["number"])).otherwise(
        a["number"].isNull() & b["number"].isNull() & a["text"].eqNullSafe(b["text"]))


def result_facts(results: DataFrame) -> DataFrame:
    """Per case and side: number of rows, the first row, and the first few rows."""
    def of(side: str) -> list[Column]:
        mine = F.col("side") == side
        first = F.when(mine & (F.col("position") <= PREVIEW_ROWS), F.struct("position", "cells"))
        return [count_if(mine).alias(f"{side}_count"),
                F.min_by("cells", F.when(mine, F.col("position"))).alias(f"{side}_first"),
                F.transform(F.sort_array(F.collect_list(first)), lambda r: r["cells"]).alias(f"{side}_preview")]
    return results.groupBy(*CASE).agg(*of("expected"), *of("actual"))


def _first_ordered_difference(rows: DataFrame) -> DataFrame:
    pairs = rows.groupBy(*CASE, "position").agg(F.max(F.when(F.col("is_expected"), F.col("row"))).alias("e"),
                                                F.max(F.when(~F.col("is_expected"), F.col("row"))).alias("a"))
    same = F.forall(F.zip_with("e", "a", _same), lambda s: s)
    return pairs.where(~F.coalesce(same, F.lit(False))).groupBy(*CASE).agg(F.min("position").alias("first_diff_row"))


def _first_unordered_difference(rows: DataFrame) -> DataFrame:
    """Rows of one side that the other lacks, the order of rows aside.

    Rows that both sides hold alike cancel out first. What is left is compared
    once more with numbers replaced by their place in a chain of numbers, each
    within the tolerance of the one before it.
    """
    surplus = F.sum(F.when(F.col("is_expected"), 1).otherwise(-1)).alias("surplus")
    left = rows.groupBy(*CASE, "row").agg(surplus, F.min("position").alias("position")).where("surplus <> 0")
    cells = left.select("*", F.posexplode("row").alias("column", "cell"))
    number = F.col("cell.number")
    order = Window.partitionBy(*CASE, "column").orderBy(number.asc_nulls_first())
    starts = F.coalesce(_apart(number, F.lag(number).over(order)), F.lit(True)).cast("int")
    chained = cells.withColumn("starts", starts).withColumn("chain", F.when(number.isNotNull(), F.sum("starts").over(order)))
    form = F.sort_array(F.collect_list(F.struct("column", "chain", "cell.text"))).alias("form")
    return (chained.groupBy(*CASE, "row", "surplus", "position").agg(form)
            .groupBy(*CASE, "form").agg(F.sum("surplus").alias("surplus"), F.min("position").alias("position"))
            .where("surplus <> 0").groupBy(*CASE).agg(F.min("position").alias("first_diff_row")))


def first_differences(results: DataFrame, cases: DataFrame) -> DataFrame:
    """run_id, question_id and first_diff_row of the ``cases`` whose sides differ in a value.

    ``cases`` names the ``columns`` to compare, and whether rows are
    ``ordered``: then they pair by position, otherwise in any order, and the
    first differing row is the earliest without a partner.
    """
    rows = results.join(cases.select(*CASE, "columns", "ordered"), CASE).select(
        *CASE, "ordered", "position", (F.col("side") == "expected").alias("is_expected"),
        _values(F.col("cells"), F.col("columns")).alias("row"))
    return _first_ordered_difference(rows.where("ordered")).unionByName(_first_unordered_difference(rows.where("not ordered")))


def diff_results(cases: DataFrame, results: DataFrame, questions: DataFrame) -> DataFrame:
    """Strict grade of every case from its recorded rows and its question's current definition.

    Cases without SQL or without result rows keep their status. Rows count as
    ordered if the expected SQL sorts or a feature asks for an order or a
    limit. A question without expected columns is compared on those of the
    first expected row. Returns one row per case: its old and new status, the
    failure type, what is missing, row counts, the first differing row, and
    the first rows of both sides.
    """
    nothing = F.array().cast("array<string>")
    rules = questions.select(F.col("id").alias("question_id"), "expected_sql",
                             F.coalesce("expected_columns", nothing).alias("expected_columns"),
                             F.coalesce("required_sql_features", nothing).alias("features"))
    sql = F.col("generated_sql")
    lacking = F.filter("features", lambda f: F.coalesce(F.array_contains(F.array(*(
        F.when(~F.regexp_like(sql, F.lit(f"(?i){pattern}")), name) for name, pattern in FEATURE_PATTERNS.items())), f), F.lit(False)))
    expected = F.coalesce("expected_columns", nothing)
    has_rows = F.coalesce(F.regexp_like(sql, F.lit(r"(?U)\S")), F.lit(False)) & F.col("actual_rows").isNotNull()
    sorts = F.coalesce(F.regexp_like("expected_sql", F.lit(r"(?i)\border\s+by\b")), F.lit(False)) | F.coalesce(
        F.arrays_overlap("features", F.array(F.lit("order_by"), F.lit("limit"))), F.lit(False))
    counts = {f"{side}_rows": F.coalesce(f"{side}_count", F.lit(0).cast("long")) for side in ("expected", "actual")}
    checked = cases.select(*CASE, "status", "generated_sql", "actual_rows").join(rules, "question_id", "left").join(
        result_facts(results), CASE, "left").select(
        *CASE, "status", has_rows.alias("has_rows"), sorts.alias("ordered"),
        F.when(has_rows, F.coalesce(lacking, nothing)).otherwise(nothing).alias("missing_features"),
        F.when(has_rows, F.array_except(expected, _names(F.col("actual_first")))).otherwise(nothing).alias("missing_columns"),
        F.when(F.size(expected) > 0, expected).otherwise(_names(F.col("expected_first"))).alias("columns"),
        *(value.alias(name) for name, value in counts.items()), "expected_preview", "actual_preview")
    early = (F.when(~F.col("has_rows"), F.coalesce(*(F.when(F.col("status") == s, kind) for s, kind in UNANSWERED.items()),
                                                   F.lit("no_generated_sql")))
             .when(F.size("missing_features") > 0, "missing_required_sql_feature")
             .when(F.size("missing_columns") > 0, "missing_expected_columns")
             .when(F.col("expected_rows") != F.col("actual_rows"), "row_count_mismatch"))
    graded = materialize(checked.withColumn("early", early), "graded-cases")
    found = graded.join(first_differences(results, graded.where("early is null")), CASE, "left")
    failure = F.coalesce("early", F.when(F.col("first_diff_row").isNotNull(), "result_set_mismatch"))
    status = F.when(~F.col("has_rows"), F.col("status")).when(failure.isNull(), "PASS").otherwise("FAIL")
    return found.select(*CASE, "status", status.alias("strict_status"), failure.alias("failure_type"), "missing_features",
                        "missing_columns", "expected_rows", "actual_rows", "first_diff_row", "expected_preview", "actual_preview")


def quick_match(cases: DataFrame, results: DataFrame, questions: DataFrame) -> DataFrame:
    """Light grade of every case: equal row counts, and first rows alike in the first three shared columns.

    Two empty results match; results without a shared expected column don't,
    nor do cases without result rows.
    """
    rules = questions.select(F.col("id").alias("question_id"), "expected_columns")
    rows = cases.select(*CASE, F.col("actual_rows").alias("logged")).join(rules, "question_id", "left").join(
        result_facts(results).drop("expected_preview", "actual_preview"), CASE, "left")
    shared = F.slice(F.filter("expected_columns", lambda c: F.array_contains(_names(F.col("expected_first")), c)
                              & F.array_contains(_names(F.col("actual_first")), c)), 1, 3)
    expected, actual = (F.coalesce(f"{side}_count", F.lit(0).cast("long")) for side in ("expected", "actual"))
    alike = (F.size(shared) > 0) & _values(F.col("expected_first"), shared).eqNullSafe(_values(F.col("actual_first"), shared))
    match = F.col("logged").isNotNull() & (expected == actual) & ((expected == 0) | F.coalesce(alike, F.lit(False)))
    return rows.select(*CASE, match.alias("matches"), expected.alias("expected_rows"), actual.alias("actual_rows"))


def summarize_grades(graded: DataFrame) -> DataFrame:
    """Per run: cases by new status, passes that didn't hold up, and other cases by failure type."""
    status = F.col("strict_status")
    by_type = graded.groupBy("run_id", F.when(status != "PASS", F.col("failure_type")).alias("type")).agg(
        F.count("*").alias("total"), *(count_if(status == s).alias(name) for s, name in (
            ("PASS", "passed"), ("FAIL", "failed"), ("REFUSED", "refused"), ("BLOCKED", "blocked"))),
        count_if((F.col("status") == "PASS") & (status != "PASS")).alias("lost_passes"))
    names = ["total", "passed", "failed", "refused", "blocked", "lost_passes"]
    types = F.collect_list(F.when(F.col("type").isNotNull(), F.struct("type", "total")))
    return by_type.groupBy("run_id").agg(*(F.sum(n).alias(n) for n in names),
                                         F.map_from_entries(F.sort_array(types)).alias("failure_types"))
