import hashlib
import random
import re

from creatorlens.llm import personal
from tests.llm.corpus import ODD_TEXTS

# Invented contact data, some of it deliberately broken.
SAMPLES = [
    "mail a.b+c@mail-1.example.com, or x@y or a@b.c_d@e.fr!", "from 10.0.0.1 and 1.2.3.4.5.6.7.8 or 300.1.1.1 1.2.3",
    "card 4539 1488 0343 6467 and 4539148803436467, not 4539148803436468", "+1 (207) 555-4077 +49.30.1234567 + 12 +1",
    "é\U0001f600 +33 1 23 45 67 89 é x@exämple.com 0001.02.3.4 99999999999.1.1.1", "4" * 3000, "1.2." * 800, "+1" + " (" * 500,
    "00000000000000 4111-1111-1111-1111 12:30 2020-01-02", "a@b.co_m@x.yz q@@w.e.r", "tel (207) 555-4077",
    "é a1@b.co, 10.0.0.1 or +49 30 1234567; x@exämple.com " * 150,
]


def strict(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)]
    return [(m.start(), k, m.end(), name) for k, (name, pattern, valid) in enumerate(rules)
            for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_certain_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    made_up = ["".join(rng.choices("0123456789.@+- ()ab", k=rng.randint(1, 60))) for _ in range(1500)]
    texts = SAMPLES + ODD_TEXTS + made_up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal.personal_data_digests(docs).collect():
        want = sorted(strict(texts[r.doc_id] or ""))
        joined = ",".join(f"{name}:{a}:{b}" for a, _, b, name in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w[1] == k for w in want) for k in range(4)]
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_judge_tells_formats_apart():
    def row(**given):
        return {name: given.get(name, 0) for name in personal.FEATURES}

    table = [(row(digits=11, plus=1), 500, 1), (row(digits=16, luhn=1), 300, 0), (row(digits=16), 0, 200), (row(digits=8), 0, 400)]
    judge = personal.fit_judge(table)
    accepted = [judge.score(f) >= judge.threshold for f, _, _ in table]
    assert accepted == [True, True, False, False]
    assert personal.fit_judge([]).threshold == float("inf")


def test_redaction_leaves_the_rest_as_it_was(spark):
    rows = [(1, "é call +1 (207) 555-4077 now, or a@b.com"), (2, "clean"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal.find_personal_data(docs)
    got = {r.doc_id: r.t for r in found.select(
        "doc_id", personal.redact(found.text, found.personal_spans).alias("t")).collect()}
    assert got == {1: "é call <PHONE> now, or <EMAIL>", 2: "clean", 3: None, 4: ""}


def test_other_forms_are_found_and_ordinary_numbers_stay(spark):
    """Invented numbers and addresses; most phones have a plus sign, the last rows have none."""
    rng = random.Random(3)
    known = [f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} on 2020-01-{rng.randint(10, 28)}" for _ in range(60)]
    cases = {
        "ask (207) 555-4077 now": "ask <PHONE> now", "or 207-555-4077.": "or <PHONE>.",
        "to jürgen@example.com, x@exämple.com": "to <EMAIL>, <EMAIL>", "+1 (207) 555-4077 10.0.0.1": "<PHONE> <IP>",
        "2020-01-02 12:30, 1609459200, a12345678901b, 1234567": "2020-01-02 12:30, 1609459200, a12345678901b, 1234567",
    }
    texts = known + list(cases) + ["so (208) 555-1234 it is"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find_personal_data(docs)
    got = {r.text: r.t for r in found.select("text", personal.redact(found.text, found.personal_spans).alias("t")).collect()}
    assert {text: got[text] for text in cases} == cases
    assert got[texts[-1]] == "so <PHONE> it is"


def test_times_and_order_numbers_are_no_phones(spark):
    """Invented phones without separators beside times in milliseconds and order numbers of the same length."""
    rng = random.Random(9)
    phones = [f"call +4915{rng.randint(10**8, 10**9 - 1)} today" for _ in range(60)]
    plain = [f"at {rng.randint(16 * 10**11, 17 * 10**11)} it ran" for _ in range(300)] + [
        f"order {rng.randint(10**12, 10**13 - 1)} has left" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(phones + plain)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal.personal_data_digests(docs).collect()}
    assert all(spans[k].startswith("phone:5:") for k in range(60))
    assert not any(spans[k] for k in range(60, len(spans)))
