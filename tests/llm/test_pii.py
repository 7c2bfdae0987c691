"""Personal data spans against the patterns read literally. All data is made up for the test."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.llm import pii


def literal(text):
    """The four base kinds by plain patterns, leftmost and without overlaps."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, ok) in rules.items()
            for m in re.finditer(pattern, text) if ok(m[0])]


def base(text):
    return [s[:3] for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a.@ -+0125(é%", max_size=40))
def test_equals_plain_patterns(text):
    assert base(text) == literal(text)


def test_known_spans():
    text = ("é a.b@c.de@x.org 1.2.3.4.5 300.1.1.1 0001.2.3.4, 4111 1111-1111 1111, "
            "+1 (555) 555-1234 and 4111111111111112")
    assert base(text) == literal(text)
    assert [k for k, *_ in base(text)] == ["email", "ip", "ip", "card", "phone"]


def test_single_digits_between_dots():
    for text, kinds in (("dns 8.8.8.8 and 1.1.1.1 only", ["ip", "ip"]), ("+1.2.3.4.5.6.7.8", ["ip", "ip", "phone"])):
        assert base(text) == literal(text)
        assert [k for k, *_ in base(text)] == kinds


def test_added_spans_need_checks_or_context():
    kinds = lambda t: [s[0] for s in pii.find_spans(t)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("amex card 378282246310005") == ["short_card"]
    assert kinds("number 378282246310005") == []
    assert kinds("phone 555 123 4567") == ["local_phone"]
    assert kinds("order 555 123 4567") == []


def test_ibans_end_where_their_country_says():
    found = lambda t: [t[a:b] for kind, a, b, _ in pii.find_spans(t) if kind == "iban"]
    spaced, joined = "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332"
    assert found(f"IBAN {spaced} 15 May") == [spaced]
    assert found(f"{joined} BIC CAIXESBB") == [joined]
    assert found(f"{spaced} GB82 WEST 1234 5698 7654 32 {joined}") == [spaced, "GB82 WEST 1234 5698 7654 32", joined]


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "1.", "+1", "a@", "1 ", "A"):
        pii.find_spans(piece * 300_000)


def test_report(spark, make_docs):
    rows = pii.personal_data_report(make_docs([None, "", "x a@b.cd é +12345678", "x a@b.cd"])).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(0, 0, 0, 0)] * 2 + [(1, 0, 0, 1), (1, 0, 0, 0)]
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[0].spans == ""
    assert rows[2].spans == "email:2:8,phone:11:20"
    assert rows[2].base_sha256 == hashlib.sha256(rows[2].spans.encode()).hexdigest()
    assert pii.personal_data_report(make_docs([])).count() == 0
