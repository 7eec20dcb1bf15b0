"""Secret spans against the patterns searched in every text.  All credentials here are made up for the test."""

import hashlib
import random
import re

from tillsight.llm.secrets import BASIC_RULES, PREFIX_RULES, find_secrets, trigram_query

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))


def expected(text):
    found = []
    for place, (kind, pattern, group, shortest) in enumerate(PATTERNS):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= shortest]
    return [span for *_, span in sorted(found)]


def test_basic_spans_equal_a_plain_search(documents):
    draw = random.Random(3)
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", "toKen", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "deadbeef" * 4, "abc", "é", "\n", "x" * 9]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(400)] + [None, "", "token=token:abcdefghi", "a" * 40 + " x" * 50_000]
    rows = {r.doc_id: r for r in find_secrets(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        spans = expected(text)
        row = rows[i]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert set(spans) <= set(row.spans.split(","))
    assert find_secrets(documents([])).count() == 0


def test_prefixed_tokens_are_added(documents):
    text = "é ghp_" + "A1b2" * 9 + " -----BEGIN RSA PRIVATE KEY-----"
    assert find_secrets(documents([(1, text)])).first().spans == "forge_token:2:42,private_key:43:74"


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert trigram_query("api_?key") == {frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"})}
    assert trigram_query("[0-9a-f]{32,}") is None
    assert trigram_query("ab(c|d)?") is None
    assert all(rule.trigrams for rule in (*BASIC_RULES[:2], *PREFIX_RULES))
