import random
import re
from collections import Counter, defaultdict

import pytest

from creatorlens.operators import grading
from creatorlens.plans import evaluation
from creatorlens.sources.tables import SCHEMAS, Tables

PATTERNS = {"limit": r"\blimit\s+\d+", "order_by": r"\border\s+by\b",
            "latest_snapshot_filter": r"max\s*\(\s*scoring_snapshot_date\s*\)"}


def same(a, b):
    if a is None or b is None or isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(a - b) <= max(1e-6, 1e-9 * max(abs(a), abs(b)))


def alike(e, a, columns):
    return all(same(e.get(c), a.get(c)) for c in columns)


def all_pair_up(expected, actual, columns):
    """Whether each expected row gets an actual row of its own, by augmenting paths."""
    owner = {}

    def place(e, tried):
        for k, a in enumerate(actual):
            if k not in tried and alike(expected[e], a, columns):
                tried.add(k)
                if k not in owner or place(owner[k], tried):
                    owner[k] = e
                    return True
        return False

    return all(place(e, set()) for e in range(len(expected)))


def grade(case, question, expected, actual):
    """Strict status, failure type and, for ordered rows, the first differing row of one case."""
    sql = case["generated_sql"]
    if not (sql or "").strip() or case["actual_rows"] is None:
        return case["status"], {"REFUSED": "answerable_refused", "BLOCKED": "validator_blocked"}.get(
            case["status"], "no_generated_sql"), None
    features, columns = question.get("required_sql_features") or [], question.get("expected_columns") or []
    if any(f in PATTERNS and not re.search(PATTERNS[f], sql, re.I) for f in features):
        return "FAIL", "missing_required_sql_feature", None
    if any(c not in (actual[0] if actual else {}) for c in columns):
        return "FAIL", "missing_expected_columns", None
    if len(expected) != len(actual):
        return "FAIL", "row_count_mismatch", None
    columns = columns or list(expected[0] if expected else [])
    if re.search(r"\border\s+by\b", question.get("expected_sql") or "", re.I) or {"order_by", "limit"} & set(features):
        wrong = [k for k, (e, a) in enumerate(zip(expected, actual), 1) if not alike(e, a, columns)]
        return ("FAIL", "result_set_mismatch", wrong[0]) if wrong else ("PASS", None, None)
    return ("PASS", None, None) if all_pair_up(expected, actual, columns) else ("FAIL", "result_set_mismatch", None)


def grade_all(cases, results, questions):
    sides = defaultdict(list)
    for r in sorted(results, key=lambda r: r["position"]):
        sides[r["run_id"], r["question_id"], r["side"]].append(
            {c["name"]: c["text"] if c["number"] is None else c["number"] for c in r["cells"]})
    catalog = {q["id"]: q for q in questions}
    return {(c["run_id"], c["question_id"]): (c["status"], *grade(c, catalog.get(c["question_id"], {}), *(
        sides[c["run_id"], c["question_id"], side] for side in ("expected", "actual")))) for c in cases}


def dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def check(found, wanted):
    assert len(found) == len(wanted)
    for r in found:
        status, strict, failure, first = wanted[r.run_id, r.question_id]
        assert (r.status, r.strict_status, r.failure_type) == (status, strict, failure), r
        if first:
            assert r.first_diff_row == first
        assert (r.first_diff_row is not None) == (failure == "result_set_mismatch")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_cases_are_graded_as_by_hand(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    light = [c for c in dicts(t.eval_cases) if c["suite"] == "light"]
    wanted = grade_all(light, dicts(t.case_results), dicts(t.questions))
    check([r for r in evaluation.diff_results(spark, base).collect() if (r.run_id, r.question_id) in wanted], wanted)

    runs = defaultdict(Counter)
    types = defaultdict(Counter)
    for (run, _), (old, new, failure, _) in wanted.items():
        runs[run].update(["total", new], lost=old == "PASS" != new)
        if new != "PASS":
            types[run][failure] += 1
    summary = evaluation.regrade_saved_runs(spark, base, str(tmp_path))
    assert {tuple(r[:7]) + (tuple(sorted(r.failure_types.items())),) for r in summary.collect()} == {
        (run, n["total"], n["PASS"], n["FAIL"], n["REFUSED"], n["BLOCKED"], n["lost"], tuple(sorted(types[run].items())))
        for run, n in runs.items()}
    evaluation.regrade_saved_runs(spark, base, str(tmp_path))
    assert spark.read.json(f"{tmp_path}/runs").count() == 2 * len(runs)
    assert spark.read.parquet(f"{tmp_path}/cases").count() == len(wanted)


def made_up_cases(seed, count):
    """Invented cases whose actual rows are the expected ones, shuffled, slightly moved, renamed, changed or repeated."""
    rng = random.Random(seed)
    questions = [{"id": f"q{k}", "expected_columns": columns, "required_sql_features": features, "expected_sql": sql}
                 for k, (columns, features, sql) in enumerate([
                     (["a", "b"], [], "select a, b from t"), (["a", "b"], ["limit"], "select a, b from t limit 5"),
                     ([], None, "select a, b from t"), (None, ["unheard_of"], "select a from t Order  By a"), (["b"], [], None)])]
    cases, results = [], []
    for k in range(count):
        question = f"q{rng.randrange(6)}"
        rows = [{"a": rng.choice([None, 1.0, 2.0, 5e9, rng.random()]), "b": rng.choice([None, "x", "y"])} for _ in range(rng.randint(0, 6))]
        rows += rows[:1]
        actual = [dict(r) for r in rows]
        if rng.random() < 0.5:
            rng.shuffle(actual)
        for r in actual:
            if r["a"] is not None and rng.random() < 0.5:
                r["a"] += rng.choice([5e-7, -5e-7, 0.0, r["a"] * 5e-10])
        change = rng.random()
        if actual and change < 0.15:
            actual[-1]["b"] = "z"
        elif actual and change < 0.3:
            actual[0]["a"] = 7.5
        elif change < 0.4:
            actual = [{"c": r["a"], "b": r["b"]} for r in actual]
        elif change < 0.5:
            actual = actual[1:]
        cases.append({"run_id": f"r{k % 3}", "question_id": question, "status": rng.choice(["PASS", "FAIL", "REFUSED", "BLOCKED"]),
                      "generated_sql": rng.choice(["select * from t limit 9", "select 1", " \n", None, "SELECT 1 LIMIT 2"]),
                      "actual_rows": rng.choice([len(actual), len(actual), len(actual), None])})
        cases[-1]["run_id"] += f"-{k}"
        for side, part in (("expected", rows), ("actual", actual)):
            results += [{"run_id": cases[-1]["run_id"], "question_id": question, "side": side, "position": p, "cells": [
                {"name": n, "number": None if isinstance(v, str) else v, "text": v if isinstance(v, str) else None}
                for n, v in r.items()]} for p, r in enumerate(part, 1)]
    return cases, results, questions


def frame(spark, rows, table):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_made_up_cases_are_graded_as_by_hand(spark):
    cases, results, questions = made_up_cases(3, 400)
    tables = frame(spark, cases, "eval_cases"), frame(spark, results, "case_results"), frame(spark, questions, "questions")
    wanted = grade_all(cases, results, questions)
    assert {f for _, _, f, _ in wanted.values()} == {
        None, "result_set_mismatch", "row_count_mismatch", "missing_expected_columns", "missing_required_sql_feature",
        "no_generated_sql", "answerable_refused", "validator_blocked"}
    check(grading.diff_results(*tables).collect(), wanted)

    sides = defaultdict(list)
    for r in results:
        sides[r["run_id"], r["side"]].append({c["name"]: (c["number"], c["text"]) for c in r["cells"]})
    catalog = {q["id"]: q["expected_columns"] or [] for q in questions}
    matches = {r.run_id: r.matches for r in grading.quick_match(*tables).collect()}
    for c in cases:
        e, a = sides[c["run_id"], "expected"], sides[c["run_id"], "actual"]
        shared = [n for n in catalog.get(c["question_id"], []) if e and a and n in e[0] and n in a[0]][:3]
        first = bool(shared) and all(e[0][n] == a[0][n] for n in shared)
        assert matches[c["run_id"]] == (c["actual_rows"] is not None and len(e) == len(a) and (not e or first))


def test_no_cases(spark):
    tables = [frame(spark, [], t) for t in ("eval_cases", "case_results", "questions")]
    assert grading.diff_results(*tables).count() == 0 and grading.quick_match(*tables).count() == 0
