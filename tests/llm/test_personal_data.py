"""Personal data against the plain patterns; all addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hypemeter.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = [
    "a.b@c.de", "x@y", "@", "_", "q%w@r-t.u.v", " ", " ", "-", ".", "+", "(", ")", "1", "255", "256", "007", "10.0.0.1",
    "0000300.1.1.1", "4111111111111111", "4111-1111-1111-1111", "4018709761430345", "12", "+1 (586) 555-8430",
    "é", "\U0001f600", "\n", "word", "٣",
]


def _luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_fixed_formats_equal_the_plain_patterns(spark):
    rng = random.Random(4)
    texts = [None, "", "1" * 50_000, "1 " * 3_000, "a" * 50_000 + "@", "+" * 1000, "9." * 1_000, *PIECES]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    found = personal_data.find_personal_data(docs, None)
    rows = found.select("doc_id", personal_data.span_text(list(personal_data.FORMATS)).alias("s")).collect()
    assert len(rows) == len(texts)
    assert [r for r in rows if r.s != _expected(texts[r.doc_id])] == []


def test_trees_add_missed_numbers_and_redaction_covers_all(spark):
    rng = random.Random(5)

    def card():
        head = "4" + "".join(rng.choices("0123456789", k=14))
        return next(head + d for d in "0123456789" if _luhn(head + d))

    texts = [f"pay {card()} now" for _ in range(300)] + [f"order {rng.randrange(10**15, 3 * 10**15)} x" for _ in range(300)]
    odd = ["room 12 " + card() + " ok", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    model = personal_data.fit_candidates(docs)
    assert model is not None
    found = personal_data.find_personal_data(docs, model).withColumn("clean", personal_data.redacted(F.col("text")))
    rows = {r.doc_id: r for r in found.collect()}
    assert all(rows[i].clean == "pay [card] now" for i in range(300))
    plain = [i for i in range(300, 600) if rows[i].clean == texts[i]]
    assert len(plain) > 240
    assert not re.search("[0-9]{16}", rows[600].clean)
    assert (rows[601].clean, rows[602].clean) == (None, "")


def test_empty_table_and_single_class(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.fit_candidates(docs) is None
    assert personal_data.find_personal_data(docs, None).count() == 0


def test_every_document_counts_in_training(spark):
    # made-up card-like numbers, one in each of more documents than fit a small sample
    docs = spark.range(20_000).select(F.concat(F.lit("order 4000000000000 x"), F.col("id").cast("string")).alias("text"))
    counted = personal_data.count_candidates(docs)
    assert counted.where("features[0] = 1").agg(F.sum("n")).first()[0] == 20_000
    assert counted.count() < 100
