"""Secrets, against Python's own regular expressions. All credentials here are made up for the test."""

import random
import re

from trigram_lm.llm.secret_scan import RULES, find_secrets, mask_secrets, trigram_query

PLAIN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXTS = [
    None, "", "no secret here", "token=token: abcdefgh", "PASSWORD = 'short' api_key:\"long-enough\"", "é token = abcdef 😀 secret: ghijklm",
    "AKIA" + "Q" * 15, "AKIA" + "Q" * 16 + " x", "a" * 23 + " " + "b" * 24, "AKIAKIA" + "7" * 20, "token = " + "0af1" * 10,
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 20, "xoxb-1234567890-abc", "sk_live_" + "a" * 20, "AIza" + "x" * 35,
    "eyJ" + "a" * 12 + ".eyJ" + "b" * 12,
]


def plain_spans(text):
    return sorted(
        (m.start(), list(PLAIN).index(kind), kind, m.end())
        for kind, (pattern, group, least) in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    )


def test_base_kinds_match_a_plain_search(spark):
    source = random.Random(5)
    bits = ["token", "=", " ", ":", '"', "abcdef", "secret", "AKIA", "0123456789abcdef", "API_KEY", "ß", "\n", "QQQQQQQQQQ", "x"]
    texts = TEXTS + ["".join(source.choices(bits, k=60)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kinds int")
    for row in find_secrets(docs).collect():
        got = [(s.start, s.kind, s.end) for s in row.secrets if s.kind in PLAIN]
        assert got == [(a, kind, b) for a, _, kind, b in plain_spans(row.text)], row.text


def test_other_kinds(spark):
    rows = find_secrets(spark.createDataFrame([(t,) for t in TEXTS[-6:]], "text string")).collect()
    kinds = [{s.kind for s in r.secrets} - set(PLAIN) for r in rows]
    assert kinds == [{"private-key"}, {"github"}, {"slack"}, {"stripe"}, {"google"}, {"jwt"}]


def test_trigram_queries_hold_for_every_match():
    for rule in RULES:
        for text in TEXTS:
            if text and re.search(rule.pattern, text):
                for clause in trigram_query(rule.pattern):
                    assert any(all(t in text.lower() for t in option) for option in clause)
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert trigram_query(r"ab(cd|ef)?g") == [frozenset([frozenset(["abg"]), frozenset(["abc", "bcd", "cdg"]), frozenset(["abe", "bef", "efg"])])]


def test_masks_and_odd_rows(spark):
    rows = [(1, "é token = " + "0af1" * 10 + " end"), (1, "é token = " + "0af1" * 10 + " end"), (None, "clean"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = mask_secrets(find_secrets(docs))
    assert masked.columns == docs.columns
    assert sorted(str(r.text) for r in masked.collect()) == ["None", "clean", "é [secret] end", "é [secret] end"]
    assert find_secrets(docs.limit(0)).count() == 0
