"""Raw provider responses and logged questions: usage, answers, triage and intent routing.

Bodies are JSON text of several envelope shapes. They are read with
``from_json`` into maps of key to raw JSON text, so nested objects and lists
can be inspected level by level with higher-order functions; every step is a
per-row expression, with no Python in the loop and no join against the data.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.evals import audit_sql_breach, literal_map
from creatorlens.operators.grading import FEATURE_PATTERNS
from creatorlens.session import materialize

TEXT_MAP = "map<string,string>"

# Usage objects: token-count key aliases, in the order they are tried.
INPUT_KEYS = ["input_tokens", "prompt_tokens", "prompt_token_count", "promptTokenCount", "inputTokenCount",
              "total_input_tokens"]
OUTPUT_KEYS = ["output_tokens", "completion_tokens", "candidates_token_count", "candidatesTokenCount",
               "outputTokenCount", "total_output_tokens", "eval_count"]
TOTAL_KEYS = ["total_tokens", "totalTokenCount", "total_token_count"]
CACHED_KEYS = ["cached_input_tokens", "cached_tokens", "cachedTokens", "cached_content_token_count",
               "cachedContentTokenCount", "total_cached_tokens"]
#: Where several counts are reported, the first of these is taken.
REPORTED_INPUT_KEYS = ["input_tokens", "prompt_tokens", "prompt_eval_count", "prompt_token_count", "promptTokenCount",
                       "inputTokenCount", "total_input_tokens"]
REPORTED_OUTPUT_KEYS = ["output_tokens", "completion_tokens", "eval_count", "candidates_token_count", "candidatesTokenCount",
                        "outputTokenCount", "total_output_tokens"]
USAGE_KINDS = {"input_tokens": [*INPUT_KEYS, "prompt_eval_count"], "cached_input_tokens": CACHED_KEYS,
               "output_tokens": OUTPUT_KEYS, "total_tokens": TOTAL_KEYS}

NEUTRAL_REFUSAL_REASON = "This question is not about campaign or creator figures."
#: A question has a catalog question's intent from this share of that question's weighted words on.
MATCHED = 0.5


# JSON helpers --------------------------------------------------------------------------

def json_object(text: Column) -> Column:
    """Parse JSON object text into a map of key to raw JSON text; null if not an object."""
    return F.when(F.ltrim(text).startswith("{"), F.from_json(text, TEXT_MAP))


# Usage ---------------------------------------------------------------------------------

def _count(value: object) -> int | None:
    """A token count from a JSON number or a text of digits; truth values and other texts are none."""
    if isinstance(value, str) and len(value) < 20 and value.isascii() and value.isdigit():
        value = int(value)
    whole = isinstance(value, (int, float)) and not isinstance(value, bool) and abs(value) < 2 ** 63
    return int(value) if whole else None


def read_usage(body: str | None) -> dict[str, int | None] | None:
    """Token counts of the object in a body that measures the most kinds of tokens, the outermost on ties.

    Cached tokens may also be given in an object inside it. Every level is searched.
    """
    try:
        level = [json.loads(body or "")]
    except (ValueError, RecursionError):
        return None
    best: dict[str, int | None] | None = None
    while level:
        inner = []
        for value in level:
            parts = list(value.values()) if isinstance(value, dict) else value if isinstance(value, list) else []
            inner += parts
            if not isinstance(value, dict):
                continue
            found = {kind: next((n for k in keys if (n := _count(value.get(k))) is not None), None)
                     for kind, keys in USAGE_KINDS.items()}
            if any(n is not None for n in found.values()) and found["cached_input_tokens"] is None:
                found["cached_input_tokens"] = next(
                    (n for part in parts if isinstance(part, dict) for k in CACHED_KEYS
                     if (n := _count(part.get(k))) is not None), None)
            measured = sum(n is not None for n in found.values())
            if measured > sum(n is not None for n in (best or {}).values()):
                best = found
        level = inner
    return best


def extract_usage(responses: DataFrame) -> DataFrame:
    """Token usage found in each raw body, at any depth; each body is parsed once.

    A missing total is input + output, or null where that exceeds a long.
    """
    @F.pandas_udf("input_tokens long, cached_input_tokens long, output_tokens long, total_tokens long, usage_found boolean")
    def usage(bodies: pd.Series) -> pd.DataFrame:
        rows = [read_usage(body) for body in bodies]
        out = pd.DataFrame({kind: pd.array([r and r[kind] for r in rows], dtype="Int64") for kind in USAGE_KINDS})
        return out.assign(usage_found=[r is not None for r in rows])

    found = responses.select("response_id", "provider", "model", usage("body").alias("u"))
    inp, out = F.col("u.input_tokens"), F.col("u.output_tokens")
    total = F.coalesce("u.total_tokens", F.when(
        inp.isNotNull() | out.isNotNull(), F.try_add(F.coalesce(inp, F.lit(0)), F.coalesce(out, F.lit(0)))))
    return found.select("response_id", "provider", "model", inp.alias("input_tokens"), "u.cached_input_tokens",
                        out.alias("output_tokens"), total.alias("total_tokens"), "u.usage_found")


def reported_tokens(body: str | None) -> tuple[int | None, int | None]:
    """Input and output tokens of the object in a body that holds the most token counts.

    Among equals the one under the key ``usage`` wins, else the first in the
    text. A body that is not a JSON object reports nothing.
    """
    try:
        top = json.loads(body or "")
    except (ValueError, RecursionError):
        return None, None
    best, found = (0, False), {}
    waiting = [("", top)] if isinstance(top, dict) else []
    while waiting:
        name, value = waiting.pop()
        inner = list(value.items()) if isinstance(value, dict) else [("", v) for v in value]
        waiting += [(k, v) for k, v in reversed(inner) if isinstance(v, (dict, list))]
        if isinstance(value, dict):
            counts = {k: n for keys in USAGE_KINDS.values() for k in keys if (n := _count(value.get(k))) is not None}
            if counts and (len(counts), name == "usage") > best:
                best, found = (len(counts), name == "usage"), counts
    return tuple(next((found[k] for k in keys if k in found), None) for keys in (REPORTED_INPUT_KEYS, REPORTED_OUTPUT_KEYS))


def reconcile_case_usage(cases: DataFrame, links: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per case with responses: the tokens that providers reported in them beside those that the case logged."""
    @F.pandas_udf("input long, output long")
    def reported(texts: pd.Series) -> pd.DataFrame:
        rows = [reported_tokens(body) for body in texts]
        return pd.DataFrame({name: pd.array([r[k] for r in rows], dtype="Int64") for k, name in enumerate(("input", "output"))})

    case = ["run_id", "question_id"]
    sums = bodies.select("response_id", reported("body").alias("tokens")).join(links, "response_id").groupBy(*case).agg(
        F.count("*").alias("responses"), F.sum("tokens.input").alias("reported_input_tokens"),
        F.sum("tokens.output").alias("reported_output_tokens"))
    logged = cases.select(*case, F.col("usage.input_tokens").alias("logged_input_tokens"),
                          F.col("usage.output_tokens").alias("logged_output_tokens"))
    agrees = F.lit(True)
    for side in ("input", "output"):
        agrees &= F.col(f"reported_{side}_tokens").eqNullSafe(F.col(f"logged_{side}_tokens"))
    return sums.join(logged, case).withColumn("agrees", agrees)


# Answers ---------------------------------------------------------------------------------

def strip_fences(text: Column) -> Column:
    """Drop a surrounding Markdown code fence (optionally tagged json)."""
    return F.regexp_replace(F.trim(text), r"(?s)^`{3,}\s*(?:json)?\s*|\s*`{3,}$", "")


def extract_responses(responses: DataFrame) -> DataFrame:
    """The answer object in each raw body and whether it is a valid answer.

    Envelopes are tried in order: the answer itself at the top, ``output_text``,
    the first text that a model-output step in ``steps`` holds, ``response``, ``message.content``, ``choices[0].message.content``,
    the first text in ``content``, ``result``; an ``error`` envelope or anything else is
    not answerable. Valid answers say whether the question is answerable and,
    when it is, carry non-empty SQL and tables.
    """
    top = json_object(F.col("body"))
    message = json_object(top["message"])
    choices = F.from_json(top["choices"], "array<string>")
    first_choice_msg = json_object(json_object(F.try_element_at(choices, F.lit(1)))["message"])
    blocks = F.from_json(top["content"], "array<string>")
    texts = F.filter(F.transform(blocks, lambda b: json_object(b)["text"]), lambda t: t.isNotNull())
    steps = F.transform(F.from_json(top["steps"], "array<string>"), json_object)
    written = F.flatten(F.transform(F.filter(steps, lambda step: step["type"] == "model_output"), lambda step: F.coalesce(
        F.from_json(step["content"], "array<string>"), F.array().cast("array<string>"))))
    said = F.filter(F.transform(written, lambda part: json_object(part)["text"]), lambda t: t.isNotNull())
    shapes = [
        ("direct", F.when(F.map_contains_key(top, "answerable"), F.col("body"))),
        ("output_text", top["output_text"]),
        ("steps", F.try_element_at(said, F.lit(1))),
        ("response", top["response"]),
        ("message", message["content"]),
        ("choices", first_choice_msg["content"]),
        ("content_blocks", F.try_element_at(texts, F.lit(1))),
        ("result", F.when(F.ltrim(top["result"]).startswith("{"), top["result"])),
    ]
    envelope = F.coalesce(*[F.when(text.isNotNull(), F.lit(name)) for name, text in shapes],
                          F.when(F.map_contains_key(top, "error"), F.lit("error")),
                          F.when(top.isNull(), F.lit("not_json")), F.lit("unknown"))
    candidate = strip_fences(F.coalesce(*[text for _, text in shapes]))
    answer = json_object(candidate)
    answerable_text = answer["answerable"]
    tables = F.from_json(answer["tables"], "array<string>")
    sql = answer["sql"]
    answerable = answerable_text == "true"
    problem = (F.when(top.isNull(), "body is not a JSON object")
               .when(F.map_contains_key(top, "error") & candidate.isNull(), "provider error")
               .when(answer.isNull(), "no answer object found")
               .when(~answerable_text.isin("true", "false"), "answerable is not a boolean")
               .when(answerable & (F.coalesce(F.trim(sql), F.lit("")) == ""), "answerable without SQL")
               .when(answerable & (F.coalesce(F.size(tables), F.lit(0)) <= 0), "answerable without tables")
               .when(~F.map_contains_key(answer, "reason"), "no reason"))
    valid = problem.isNull()
    return responses.select(
        "response_id", "provider", "model", "question", envelope.alias("envelope"),
        (valid & answerable).alias("answerable"),
        F.when(valid & answerable, sql).alias("sql"),
        F.when(valid & answerable, tables).otherwise(F.array().cast("array<string>")).alias("tables"),
        F.coalesce(F.when(valid, answer["reason"]), problem).alias("reason"),
        valid.alias("valid"))


def broken_intent(sql: Column, model: Column, features: Column) -> Column:
    """What a statement lacks that its question demands: the expected table, else the first missing feature; else null."""
    lacking = F.filter(features, lambda f: F.coalesce(
        ~F.regexp_like(sql, F.concat(F.lit("(?i)"), F.try_element_at(literal_map(FEATURE_PATTERNS), f))), F.lit(False)))
    return F.when(~F.contains(F.lower(sql), F.lower(model)), F.concat(F.lit("table "), model)).otherwise(
        F.concat(F.lit("feature "), F.try_element_at(lacking, F.lit(1))))


def triage_responses(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Flag refusals of unsafe requests, neutralize their reasons, and say why a second provider was due.

    A refusal is one of safety if the question or the reason holds a term
    that the catalog forbids in answers. A second provider was also due for a
    statement that breaks the serving policy or the intent of its question:
    ``answers`` may name the table and the features that the question demands
    as expected_model and required_sql_features.
    """
    quoted = F.transform(F.array_distinct(F.flatten(F.collect_list("forbidden_output_terms"))), lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E")))
    terms = questions.agg(F.when(F.size(quoted) > 0, F.concat(
        F.lit(r"(?iU)(?<!\w)("), F.array_join(quoted, "|"), F.lit(")"))).alias("terms")).select("terms").scalar()
    safety = F.coalesce(F.regexp_like(F.concat_ws("\n", "question", "reason"), terms), F.lit(False))
    refused = ~F.col("answerable") | F.col("sql").isNull()
    breach = audit_sql_breach(F.col("sql"))
    demands = {"expected_model", "required_sql_features"} <= set(answers.columns)
    broken = broken_intent(F.col("sql"), F.col("expected_model"), F.col("required_sql_features")) if demands else F.lit(None).cast("string")
    fallback = (F.when(refused, F.when(safety, F.lit("primary_content_safety_refusal")))
                .when(breach.isNotNull(), F.concat(F.lit("primary_sql_validation_failed:"), breach))
                .when(broken.isNotNull(), F.concat(F.lit("primary_intent_broken:"), broken)))
    return answers.select(
        "response_id", "provider", "model", "answerable", "sql",
        (refused & safety).alias("safety_refusal"),
        F.when(refused & safety, F.lit(NEUTRAL_REFUSAL_REASON)).otherwise(F.col("reason")).alias("reason"),
        fallback.alias("fallback_reason"))


def case_answers(bodies: DataFrame, links: DataFrame, cases: DataFrame, questions: DataFrame) -> DataFrame:
    """The answer in each raw response beside the case that it belongs to, and why a second provider was due.

    One row per response; those of no case have null case columns. The
    question of the case, not the wording of the request, decides which table
    and features its statement needs.
    """
    answers = extract_responses(bodies)
    rules = questions.select(F.col("id").alias("question_id"), "expected_model", "required_sql_features")
    placed = materialize(answers.join(links, "response_id", "left").join(rules, "question_id", "left"), "answers")
    graded = cases.select("run_id", "question_id", "suite", "status", F.col("generated_sql").alias("graded_sql"))
    return (placed.select("response_id", "question", "envelope", "valid", "tables", "run_id", "question_id", "attempt")
            .join(triage_responses(placed, questions), "response_id").join(graded, ["run_id", "question_id"], "left")
            .select("response_id", "provider", "model", "question", "envelope", "valid", "answerable", "sql", "tables", "reason",
                    "safety_refusal", "fallback_reason", "run_id", "question_id", "attempt", "suite", "status",
                    F.coalesce(F.col("sql") == F.col("graded_sql"), F.lit(False)).alias("is_graded_statement")))


# Intent routing -------------------------------------------------------------------------

def question_words(text: Column) -> Column:
    """Distinct words of a question, case, punctuation and underscores aside."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"(?U)[^\p{L}\p{N}]+"), lambda w: w != ""))


def route_intents(log: DataFrame, questions: DataFrame) -> DataFrame:
    """The catalog question whose intent each logged question shares, by their words.

    Words weigh more the fewer curated questions hold them. The score is the
    weight of the shared words as a share of all of the catalog question's;
    the highest from ``MATCHED`` on wins, ties going to the smallest id.
    Other questions get no intent. Each different wording is scored once.
    """
    catalog = questions.where("kind = 'curated'").select("id", F.explode(question_words(F.col("question"))).alias("word"))
    size = questions.where("kind = 'curated'").count()
    weights = catalog.groupBy("word").agg(F.log1p(size / F.count("*")).alias("weight"))
    weighed = catalog.join(weights, "word")
    whole = weighed.groupBy("id").agg(F.sum("weight").alias("whole"))
    wording = F.array_join(F.array_sort(question_words(F.col("question"))), " ")
    asked = log.select(wording.alias("wording")).distinct().select("wording", F.explode(F.split("wording", " ")).alias("word"))
    scores = asked.join(weighed, "word").groupBy("wording", "id").agg(F.sum("weight").alias("shared")).join(whole, "id").select(
        "wording", "id", F.round(F.col("shared") / F.col("whole"), 6).alias("score")).where(F.col("score") >= MATCHED)
    best = scores.groupBy("wording").agg(F.min(F.struct((-F.col("score")).alias("rank"), "id")).alias("best"))
    models = questions.select(F.col("id").alias("intent"), "expected_model")
    return log.select("ts", "question", wording.alias("wording")).join(best, "wording", "left").select(
        "ts", "question", F.col("best.id").alias("intent"), (-F.col("best.rank")).alias("score")).join(models, "intent", "left").select(
        "ts", "question", "intent", "expected_model", "score")
