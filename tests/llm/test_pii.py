"""All identifiers here are made up for the tests."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import pii


def plain_patterns(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub(r"\D", "", m[0])]
        doubled = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and doubled % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]


@settings(max_examples=500, deadline=None)
@given(st.text("ab5012..@@ +-()%", max_size=60))
def test_plain_identifiers(text):
    assert pii.plain_spans(text) == plain_patterns(text)


@pytest.mark.parametrize(("text", "clear"), [
    ("write ann (at) mail [dot] com now", "write <email> now"),
    ("аnn@example.com hi", "<email> hi"),
    ("ann at example dot com", "<email>"),
    ("call plus four four two zero seven nine four six zero nine five eight ok", "call <phone> ok"),
    ("card four one one one one one one one one one one one one one one one", "card <card>"),
    ("host 10 dot 0 dot 0 dot 1 up", "host <ip> up"),
    ("look at the dot on page one two", "look at the dot on page one two"),
    ("write jane ( at ) example.com", "write <email>"),
    ("write jane{@}example.com", "write <email>"),
    ("call +1 four one five 555 2671 now", "call <phone> now"),
    ("the ſix ſeven of аll", "the ſix ſeven of аll"),
])
def test_disguises(text, clear):
    assert pii.redacted(text) == clear


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(["at", "DOT", ".", "@", "(", "}", "[", ">", " ", "\n", "\u00a0", "-", "one", "Two", "plus", "com", "a", "\u00ad", "о", "é"]),
                max_size=12).map("".join))
def test_every_rewritten_text_is_looked_at(text):
    assert pii.disguised(text) or pii.rewritten(text)[0] == text


def test_every_look_alike_is_looked_at():
    assert all(pii.disguised(chr(c)) for c in pii.LOOK_ALIKES)


def test_odd_rows(odd_docs, no_docs):
    clean = pii.without_personal_data(odd_docs)
    assert clean.schema.names == odd_docs.schema.names and sorted(map(str, clean.collect())) == sorted(map(str, odd_docs.collect()))
    assert pii.without_personal_data(no_docs).count() == 0


def test_many_identifiers_beside_a_disguise_take_linear_time():
    begin = time.monotonic()
    base, found = pii.find_spans("a@example.com " * 100_000 + "jane (at) example (dot) org")
    assert len(base) == 100_000 and len(found) == 100_001
    assert time.monotonic() - begin < 20
