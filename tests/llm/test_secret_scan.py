"""The trigram index against a plain search of every text."""

from __future__ import annotations

import hashlib
import re

import pytest

from iterprof.llm import secret_scan

DOCS = "doc_id long, text string, text_id string, rules int"

# Invented credentials; none is real.
TEXTS = [
    'api_key = "abcDEF123+/="  apikey:zzzzzz ApI_KeY:  "short"',
    "password=secret=abcdef token=12345 TOKEN: 123456",
    "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15 + " xAKIA" + "7" * 30,
    "ü" * 10 + "f" * 24 + "g" + "a" * 23 + "\nto\nken = 'abcdefgh'",
    "-----BEGIN RSA PRIVATE KEY-----\nabc\n-----BEGIN PRIVATE KEY-----",
    "ghp_" + "z1" * 18 + " xoxb-1234567890 eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
    "to",
    "ken=abcdefgh",
    "",
    None,
    "x " * 3_000_000 + "passwd = 'hunter2hunter2'",
]


def expected(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for n, r in enumerate(secret_scan.RULES):
        for m in re.compile(r.pattern, re.ASCII).finditer(text or ""):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), n, m.end()))
    return [(secret_scan.RULES[n].kind, a, b) for a, n, b in sorted(found)]


def test_spans_equal_a_plain_search(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1), (0, TEXTS[1], "x", 1), (None, TEXTS[2], "x", 1)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in found)
    assert got == sorted((str(i), expected(t)) for i, t, *_ in rows)
    assert sum(len(s) for _, s in got) > 15


def test_rules_without_trigrams_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "aé17 b", "x", 1)], DOCS)
    rules = [secret_scan.SecretRule("number", "[0-9]+")]
    assert [tuple(s) for s in secret_scan.find_secrets(docs, rules).first().spans] == [("number", 2, 4)]
    assert secret_scan.find_secrets(docs.limit(0)).isEmpty()


def shown(pattern: str) -> list[list[str]]:
    clauses = secret_scan.trigram_condition(pattern)
    return [sorted(" ".join(sorted(t.to_bytes(3).decode() for t in way)) for way in c) for c in clauses]


@pytest.mark.parametrize(
    ("pattern", "needs"),
    [
        ("abc", [["abc"]]),
        ("(?i)ABCD", [["abc bcd"]]),
        ("ab?cd", [["abc bcd", "acd"]]),
        ("(abc|xyz)+[0-9]", [["abc", "xyz"]]),
        ("abc.*xyz", [["abc"], ["xyz"]]),
        ("(abc.*|xyz)q", [["abc", "xyz"]]),
        ("(abc.*|[0-9]+)q", []),
        ("(abc)*de", []),
        ("[a-f]{24,}", []),
        (r"ab\bc$", [["abc"]]),
    ],
)
def test_conditions_follow_from_the_expression(pattern, needs):
    assert shown(pattern) == needs


def test_digest_covers_base_kinds_only(spark, workdir):
    spark.createDataFrame([(5, TEXTS[5] + " token=abcdef", "x", 1)], DOCS).write.parquet(f"{workdir}/documents.parquet")
    r = secret_scan.document_secrets(spark, workdir).first()
    start = len(TEXTS[5]) + 1
    assert (r.n_assign, r.n_access, r.n_hex) == (1, 0, 0)
    assert r.base_sha256 == hashlib.sha256(f"assign:{start}:{start + 12}".encode()).hexdigest()
    assert len(r.spans.split(",")) == 4
