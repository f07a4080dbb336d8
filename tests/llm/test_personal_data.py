"""Personal-data spans against plain regular expressions, and what the anchors add. All data is made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stemline.llm.personal_data import find_personal_data, mask_personal_data, masked, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def keep(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def by_patterns(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if keep(k, m[0])]


def test_equals_plain_patterns_on_random_texts():
    rng = random.Random(1)
    pieces = ["4539578763621486", "4539 5787-6362 1486", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "a@b.c", "@", ".",
              "+1 (888) 555-6841", "+", " ", "-", "9", "x.y%z@q-r.example.com", "..", "é", "\n", "(", "00001.2.3.255"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert [s for s in spans_of(text) if s[0] in PATTERNS] == by_patterns(text), text


def test_cues_and_logins():
    text = "IBAN: DE89 3704 0044 0532 0130 00, token = \"4d44c79e8bf7c557\" at ftp://bob:hunter2@host/x, token: nothing"
    assert [text[s:e] for _, s, e in spans_of(text)] == ["bob:hunter2", "DE89 3704 0044 0532 0130 00", "4d44c79e8bf7c557"]
    assert masked("mail a.b@example.com now") == "mail [EMAIL] now"


@pytest.mark.parametrize("text,value", [  # all made up
    ("Account number: 12345678", "12345678"), ("Account no. 12345678", "12345678"), ("Tax ID: 12-3456789", "12-3456789"),
    ("tax id 12-3456789", "12-3456789"), ("İ Customer No. A1234567", "A1234567"), ("ACCOUNT_ID=12345678", "12345678"),
    ("iban no. DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"), ("Api_Key = k1234567", "k1234567"),
    ("account numbering 12345678", None), ("customer north 12345678", None), ("the account of 12345678", None)])
def test_words_between_cue_and_identifier(text, value):
    assert [text[s:e] for _, s, e in spans_of(text)] == [value] * (value is not None)


@pytest.mark.parametrize("text,value", [  # all made up
    ("password=Tr0ub4dor&3xyz next", "Tr0ub4dor&3xyz"), ("password: hunter2!", "hunter2!"), ("Token: ab1.cd2.ef3.", "ab1.cd2.ef3"),
    ('{"secret": "with 1 space", "x": 2}', "with 1 space"), ("api_key = 'k#1/2+3=='", "k#1/2+3=="), ("token=a1?token=b2345", "a1?token=b2345"),
    ("password: forgotten", None), ('token = "unclosed 1234567', None)])
def test_secrets_are_read_to_their_end(text, value):
    assert [text[s:e] for _, s, e in spans_of(text)] == [value] * (value is not None)


def test_long_texts_are_linear():
    assert spans_of("7" * 300_000) == []
    assert spans_of("token=" * 200_000) == []


@pytest.mark.parametrize("make", [find_personal_data, mask_personal_data])
def test_null_empty_and_repeated_rows(spark, make):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x a@b.c"), (3, "x a@b.c")], "doc_id long, text string")
    rows = df.select("doc_id", make(F.col("text")).alias("out")).orderBy("doc_id").collect()
    assert [bool(r.out) for r in rows] == [False, False, True, True]
    assert df.limit(0).select(make(F.col("text"))).count() == 0
