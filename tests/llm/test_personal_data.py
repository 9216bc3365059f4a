"""All names, numbers and addresses here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from gatehouse.llm.personal_data import find_personal_data, personal_data_job
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def brute_force(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                out.append((kind, *m.span()))
    return out


def spans(rows, column="spans"):
    return {k: [tuple(s) for s in r[column]] for k, r in rows.items()}


def test_fixed_forms_agree_with_plain_search(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "_d@e.f-g.h", "@", "é", "😀 ", "+", "1.2.3.4", ".5", "255.0.0256.1", "4111 1111 1111 1111", "-", " ", "4012888888881881",
             "+1 (206) 555-0100", "0", "(", ")", "9", "x", "00000255.1.1.1", "\n", "+49.30 1234567", "256.1.1.1"]
    texts = {k: "".join(rng.choice(parts) for _ in range(rng.randrange(25))) for k in range(400)}
    texts |= {1000: None, 1001: "", 1002: "1" * 100_000, 1003: "a" * 3_000, 1004: "a.b@c " * 20_000, 1005: "x@y.z " * 500}
    got = by_id(find_personal_data(documents(spark, texts, spans=F.lit("clash"), other=F.lit(1))))
    assert spans(got) == {k: brute_force(t) for k, t in texts.items()}
    assert sum(len(r.spans) for r in got.values()) > 700


def test_patterns_find_identifiers_without_a_fixed_form(spark):
    texts = {k: f"Words. Call me at +1 (206) 555-01{k:02} or so" for k in range(12)}
    texts |= {100: "é call me at 555-0199 today", 101: "he paid 555-0199 there", 102: "call me at home", 103: "ring 030 1234567"}
    # Copies of one text give a pattern no support.
    texts |= {200 + k: "ring +1 (206) 555-0177" for k in range(30)}
    got = by_id(find_personal_data(documents(spark, texts)))
    assert spans(got, "learned") == {k: [("phone", 13, 21)] if k == 100 else [] for k in texts}
    assert texts[100][13:21] == "555-0199"


def test_job_lists_spans(spark):
    folder = sf_dir("sf0.01")
    got = by_id(personal_data_job(spark, folder))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for k, r in got.items():
        want = brute_force(texts[k])
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in want) for kind in FORMS]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")], "doc_id long, text string")
    assert [len(r.spans) for r in find_personal_data(docs).collect()] == [1, 1, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
