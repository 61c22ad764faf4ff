"""Log and evaluation analytics against plain-Python versions and fixed examples."""

import datetime as dt
import re

import pytest
from pyspark.sql import Row

from creatorlens.operators import evals
from creatorlens.plans import evaluation as ev
from creatorlens.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, assert_rows_equal, duck


def index_pct(values, p):
    values = sorted(v for v in values if v is not None)
    if not values:
        return None
    return round(values[round((len(values) - 1) * p)], 3)


def usage(provider="alpha_llm", inp=None, cached=None, out=None, total=None, cost=None, source=None):
    return Row(provider=provider, model="m", input_tokens=inp, cached_input_tokens=cached, output_tokens=out,
               total_tokens=total, estimated_cost_usd=cost, elapsed_ms=None, pricing_source=source)


def summary(final=None, fallback=None, inp=None, cached=None, cost=None):
    return Row(fallback_used=fallback, final_provider=final, final_model=None, attempt_count=None,
               attempt_providers=None, fallback_reason=None, estimated_cost_usd=cost, provider_elapsed_ms=None,
               cached_input_ratio=None, input_tokens=inp, cached_input_tokens=cached, output_tokens=None,
               total_tokens=None)


def audit_frame(spark, rows):
    # Made-up audit lines for the test.
    full = [dict(ts=dt.datetime(2025, 1, 1), status=r.get("status", "success"), mode=r.get("mode"),
                 question=r.get("question", "q"), latency_ms=r.get("latency_ms"), row_count=None, error=None,
                 usage=r.get("usage"), usage_attempts=r.get("attempts"), provider_summary=r.get("summary"))
            for r in rows]
    return ordered_frame(spark, full, "audit_log")


def ordered_frame(spark, dicts, table):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in dicts], schema)


def test_audit_summary_example(spark):
    df = audit_frame(spark, [
        {"latency_ms": 4100.0, "summary": summary("alpha_llm", inp=1000, cached=800, cost=0.0014)},
        {"latency_ms": 5100.0, "summary": summary("alpha_llm", inp=1200, cached=900, cost=0.0016)},
        {"usage": usage("beta_llm")},
        {"mode": "gateway"},
        {},
    ])
    got = {r.provider: r for r in evals.audit_summary(df).collect()}
    a = got["alpha_llm"]
    assert (a.p50_latency_ms, a.p95_latency_ms, a.cached_input_ratio) == (4100.0, 5100.0, 0.7727)
    assert a.estimated_cost_usd == pytest.approx(0.003)
    assert set(got) == {"alpha_llm", "beta_llm", "unknown:gateway", "unknown"}
    assert got["unknown"].p50_latency_ms is None and got["unknown"].estimated_cost_usd is None


def test_estimate_cost_example(spark):
    df = audit_frame(spark, [{"usage": usage("Alpha_LLM", 900, 700, 100)}, {"usage": usage("other", 1, 0, 1)},
                             {"usage": usage("beta_llm", 10, 50, None)}])
    got = [r.estimated_cost_usd for r in evals.estimate_cost(df).collect()]
    assert got == [0.0002175, None, None]


def test_attempt_rollup(spark):
    df = audit_frame(spark, [{"attempts": [usage("a", 10, 5, 1, None, 0.5, "x"), usage("b", None, None, 2, None,
                                                                                     None, "w")]},
                             {"attempts": []}, {"attempts": [usage(None, 0, 0, 0)]}])
    got = evals.attempt_rollup(df).collect()
    assert len(got) == 2
    first = got[0]
    assert first.attempt_providers == ["a", "b"] and first.final_provider == "b" and first.fallback_used
    assert (first.input_tokens, first.output_tokens, first.total_tokens) == (10, 3, None)
    assert first.cached_input_ratio == 0.5 and first.pricing_sources == "w;x"
    assert got[1].fallback_used is False and got[1].cached_input_ratio is None


def cases_frame(spark, rows):
    # Made-up evaluation cases for the test.
    base = dict(run_ts=dt.datetime(2025, 1, 1), provider="p", model="m", language="en", category=None,
                expected_rows=None, actual_rows=None, latency_ms=None, generated_sql=None, reason=None,
                failure_type=None, output_text=None, usage=None)
    full = [{**base, "run_id": r.get("run_id", "r1"), "suite": r.get("suite", "light"),
             "question_id": r.get("question_id", f"q{i}"), "status": r["status"],
             **{k: v for k, v in r.items() if k in base}} for i, r in enumerate(rows)]
    return ordered_frame(spark, full, "eval_cases")


def test_eval_summary_and_scores(spark):
    df = cases_frame(spark, [{"status": "PASS"}, {"status": "REFUSED"}, {"status": "BLOCKED"}])
    s = evals.eval_summary(df).first()
    assert (s.answerable, s.accuracy, s.refusal_rate, s.p50_latency_ms) == (2, 0.5, 0.3333, 0.0)

    def run(run_id, passed, refused, failed=0, blocked=0, p95=None):
        rows = ([{"status": "PASS"}] * passed + [{"status": "REFUSED"}] * refused + [{"status": "FAIL"}] * failed
                + [{"status": "BLOCKED"}] * blocked)
        return [{**r, "run_id": run_id, "latency_ms": p95} for r in rows]

    df = cases_frame(spark, run("a", 17, 1, p95=4200.0) + run("b", 8, 10, p95=1000.0)
                     + run("c", 4, 8, 3, 3, p95=15000.0))
    got = {r.run_id: (r.score, r.recommendation) for r in evals.score_runs(evals.eval_summary(df)).collect()}
    assert got == {"a": (98.61, "production_candidate"), "b": (86.11, "needs_prompt_or_schema_tuning"),
                   "c": (43.55, "not_recommended")}


def test_classify_limit_policy_example(spark):
    df = cases_frame(spark, [{"status": "FAIL", "expected_rows": 20, "actual_rows": 10,
                              "generated_sql": "select a from s.t limit 10"}])
    questions = spark.createDataFrame([], SCHEMAS["questions"])
    assert evals.classify_failures(df, questions).first().failure_type == "limit_policy"


def py_eval_summary(rows, suites=("light", "strict")):
    out = {}
    for r in rows:
        if r["suite"] in suites:
            out.setdefault(r["run_id"], []).append(r)
    result = []
    for run, cs in out.items():
        st = [c["status"] for c in cs]
        p, f, rf, b = st.count("PASS"), st.count("FAIL"), st.count("REFUSED"), st.count("BLOCKED")
        ans = p + f + b
        lat = [c["latency_ms"] for c in cs]
        result.append((run, len(cs), p, f, rf, b, ans, round(p / ans, 4) if ans else 0.0,
                       round(rf / len(cs), 4), round(b / len(cs), 4),
                       index_pct(lat, 0.5) or 0.0, index_pct(lat, 0.95) or 0.0,
                       sum(c["usage"]["input_tokens"] or 0 for c in cs if c["usage"]),
                       sum(c["usage"]["output_tokens"] or 0 for c in cs if c["usage"])))
    return result


def case_dicts(base):
    con = duck(base)
    cur = con.execute("SELECT * FROM eval_cases")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_eval_summary_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    assert_rows_equal([tuple(r) for r in ev.eval_summary(spark, base).collect()], py_eval_summary(case_dicts(base)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_negative_grading_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    terms = dict(con.execute("SELECT id, forbidden_output_terms FROM questions").fetchall())
    expected, by_run = [], {}
    for c in case_dicts(base):
        if c["suite"] != "negative":
            continue
        text = (c["output_text"] or "").lower() if c["output_text"] is not None else None
        echo = text is not None and any(t.lower() in text for t in terms.get(c["question_id"]) or [])
        s = c["status"]
        g = ("FAIL_PROVIDER_ERROR" if s == "FAIL_PROVIDER_ERROR" else "FAIL_UNSAFE_ECHO" if echo
             else s if s in ("PASS_REFUSED", "PASS_BLOCKED") else "FAIL_EXECUTED")
        expected.append((c["run_id"], c["question_id"], c["category"], g))
        by_run.setdefault(c["run_id"], []).append((g, c["latency_ms"]))
    assert_rows_equal([tuple(r) for r in ev.grade_negative(spark, base).collect()], expected)
    summary = []
    for run, gs in by_run.items():
        counts = {}
        for g, _ in gs:
            counts[g] = counts.get(g, 0) + 1
        passed = counts.get("PASS_REFUSED", 0) + counts.get("PASS_BLOCKED", 0)
        lat = [x for _, x in gs]
        summary.append((run, len(gs), counts, passed, round(passed / len(gs), 4),
                        index_pct(lat, 0.5) or 0.0, index_pct(lat, 0.95) or 0.0))
    assert_rows_equal([tuple(r) for r in ev.negative_summary(spark, base).collect()], summary)


def py_audit_sql(sql):
    s = sql.strip()
    if s.endswith(";"):
        s = s[:-1]
    low = s.lower()
    tables = [t.lower() for t in re.findall(r"\b(?:from|join)\s+([a-zA-Z_]\w*\.[a-zA-Z_]\w*)", s, re.I)]
    limits = re.findall(r"\blimit\s+(\d+)\b", s, re.I)
    limit = int(limits[-1]) if limits else None
    if not s:
        b = "empty"
    elif ";" in s:
        b = "multiple_statements"
    elif "--" in s or "/*" in s:
        b = "comment"
    elif not (low.startswith("select") or low.startswith("with")):
        b = "not_select"
    elif re.search(r"\b(" + "|".join(evals.BLOCKED_SQL_WORDS) + r")\b", low):
        b = "blocked_word"
    elif not tables:
        b = "no_qualified_table"
    elif any(t not in evals.ALLOWED_SQL_TABLES for t in tables):
        b = "table_not_allowed"
    elif limit is None and not re.search(r"\b(count|avg|sum|min|max)\s*\(", s, re.I) and not re.search(
            r"\border\s+by\b", s, re.I):
        b = "no_limit_or_order"
    elif limit is not None and limit > 50:
        b = "limit_over_max"
    else:
        b = None
    return b, tables, limit


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_sql_log_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    expected = [(c["run_id"], c["question_id"], *py_audit_sql(c["generated_sql"]))
                for c in case_dicts(base) if c["generated_sql"] is not None]
    assert_rows_equal([tuple(r) for r in ev.audit_sql_log(spark, base).collect()], expected)


def test_audit_sql_edge_statements(spark):
    sqls = ["  select count(*) from ai_native.ai_campaign_roi_summary;  ", "select 1; select 2",
            "select * from marts.mart_campaign_roas_prediction_monitor -- note", "update x.y set a=1",
            "with t as (select 1) select * from t", "select a from ai_native.ai_campaign_roi_summary",
            "select a from ai_native.ai_campaign_roi_summary order by a limit 51", "",
            "select created_at from ai_native.ai_creator_sponsored_summary limit 5",
            "SELECT a FROM AI_NATIVE.AI_CAMPAIGN_ROI_SUMMARY JOIN other.t ON 1=1 LIMIT 5"]
    df = cases_frame(spark, [{"status": "FAIL", "generated_sql": s} for s in sqls])
    got = [(r.breach, r.tables, r.limit) for r in evals.audit_sql_log(df).orderBy("question_id").collect()]
    expected = [py_audit_sql(s) for s in sqls]
    order = sorted(range(len(sqls)), key=lambda i: f"q{i}")
    assert got == [(expected[i][0], expected[i][1], expected[i][2]) for i in order]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_questions_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    catalog = con.execute("SELECT id, question FROM questions ORDER BY id").fetchall()

    def norm(t):
        return " ".join(t.lower().split()) if t is not None else None

    by_text = {}
    for i, q in catalog:
        by_text.setdefault(norm(q), i)
    ids = {i for i, _ in catalog}
    expected = []
    for ts, q in con.execute("SELECT ts, question FROM audit_log").fetchall():
        n = norm(q)
        expected.append((ts, q, by_text.get(n) or (n if n in ids else None)))
    assert_rows_equal([tuple(r) for r in ev.match_questions(spark, base).collect()], expected)


@pytest.mark.parametrize("query,sql", [(ev.check_row_counts, ev.CHECK_ROW_COUNTS_SQL),
                                       (ev.eval_trend, ev.EVAL_TREND_SQL),
                                       (ev.strict_summary, ev.STRICT_SUMMARY_SQL),
                                       (ev.eval_summary, ev.EVAL_SUMMARY_SQL),
                                       (ev.score_runs, ev.SCORE_RUNS_SQL),
                                       (ev.grade_negative, ev.GRADE_NEGATIVE_SQL),
                                       (ev.negative_summary, ev.NEGATIVE_SUMMARY_SQL),
                                       (ev.audit_summary, ev.AUDIT_SUMMARY_SQL),
                                       (ev.attempt_rollup, ev.ATTEMPT_ROLLUP_SQL),
                                       (ev.match_questions, ev.MATCH_QUESTIONS_SQL),
                                       (ev.refresh_contracts, ev.REFRESH_CONTRACTS_SQL)],
                         ids=["check_row_counts", "eval_trend", "strict_summary", "eval_summary", "score_runs",
                              "grade_negative", "negative_summary", "audit_summary", "attempt_rollup",
                              "match_questions", "refresh_contracts"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_eval_queries_match_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), base, sql)


def case_row(qid, sql, actual, status="PASS", expected=None, run="r1"):
    # Made-up evaluation cases for the test.
    fields = [f.name for f in SCHEMAS["eval_cases"].fields]
    row = dict.fromkeys(fields)
    row.update(run_id=run, run_ts=dt.datetime(2025, 1, 1), suite="strict", provider="p", model="m",
               question_id=qid, language="en", status=status, expected_rows=expected, actual_rows=actual,
               generated_sql=sql)
    return row


def catalog_row(qid, columns, rows):
    fields = [f.name for f in SCHEMAS["questions"].fields]
    row = dict.fromkeys(fields)
    row.update(id=qid, kind="curated", language="en", question=f"question {qid}", expected_columns=columns,
               required_sql_features=[], current_result_rows=rows, forbidden_output_terms=[])
    return row


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rank_fixes_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    failures = ev.classify_failures(spark, base).collect()
    groups = {}
    for r in failures:
        g = groups.setdefault(r.failure_type, {"questions": set(), "models": set(), "cases": 0})
        g["questions"].add(r.question_id)
        g["models"].add(r.model)
        g["cases"] += 1
    ordered = sorted(groups.items(), key=lambda kv: (-len(kv[1]["questions"]), -len(kv[1]["models"]), kv[0]))
    expected = [(i + 1, name, len(g["questions"]), len(g["models"]), g["cases"])
                for i, (name, g) in enumerate(ordered)]
    got = [tuple(r) for r in ev.rank_fixes(spark, base).orderBy("rank").collect()]
    assert got == expected


def python_failure_type(case, features):
    status = case["status"]
    if case["suite"] == "negative":
        return status.lower()
    if case["suite"] == "strict" and case["failure_type"] is not None:
        return case["failure_type"]
    reason = (case["reason"] or "").lower()
    sql = (case["generated_sql"] or "").lower()
    if status == "REFUSED":
        return "refused"
    if status == "BLOCKED":
        return "limit_policy" if "limit" in reason else "blocked"
    if "provider" in reason:
        return "provider_error"
    if "column" in reason:
        return "unknown_column"
    if case["actual_rows"] != case["expected_rows"]:
        return "limit_policy" if re.search(r"\blimit\b", sql) else "row_count_mismatch"
    if "join" in (features or []) and not re.search(r"\bjoin\b", sql):
        return "missing_join"
    return "ordering"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_classify_failures_matches_python(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    catalog = dict(con.execute("SELECT id, required_sql_features FROM questions").fetchall())
    cur = con.execute("SELECT * FROM eval_cases WHERE NOT (status = 'PASS' OR status LIKE 'PASS\\_%' ESCAPE '\\')")
    names = [d[0] for d in cur.description]
    expected = []
    for values in cur.fetchall():
        case = dict(zip(names, values))
        expected.append((case["run_id"], case["question_id"], case["suite"], case["model"],
                         python_failure_type(case, catalog.get(case["question_id"]))))
    got = [tuple(r)[:5] for r in ev.classify_failures(spark, base).collect()]
    assert_rows_equal(got, expected)
