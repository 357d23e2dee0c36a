from __future__ import annotations

import pytest

from courtcast.llm.private_data import find_private, in_format_of, surrogate

# All names, numbers and addresses here are made up.


def _found(text):
    return [text[m.start : m.end] for m in find_private(text)]


@pytest.mark.parametrize(
    ("text", "private"),
    [
        ("John Smith came. Later Smith left, and John stayed.", ["John", "Smith", "Smith", "John"]),
        ("Ask Dr. Weber or Prof. Dr. Anna Vogel; Weber knows.", ["Weber", "Anna", "Vogel", "Weber"]),
        ("Jean-Pierre Dupont-Moretti et M. Leroy", ["Jean", "Pierre", "Dupont", "Moretti", "Leroy"]),
        ("el señor García y Carmen de la Cruz", ["García", "Carmen", "Cruz"]),
        ("Peter came. The end of Paris", []),
        ("Maria In Rome", []),
    ],
)
def test_every_mention_of_a_person(text, private):
    assert _found(text) == private


@pytest.mark.parametrize(
    "number",
    ["01 23 45 67 89", "06.12.34.56.78", "612 34 56 78", "91 123 45 67", "+33 1 23 45 67 89", "+34 612 34 56 78", "089 12 34 56 78"],
)
def test_phone_numbers_in_pairs(number):
    text = f"Call {number}, please"
    (m,) = find_private(text)
    assert (m.kind, text[m.start : m.end]) == ("phone", number)
    other = in_format_of(number, "phone", surrogate(b"key", "phone", m.value, 0))
    assert other != number and _found(f"Call {other}, please") == [other]


def test_other_numbers_stay():
    assert _found("On 2024-01-15 10:30 we had 10 20 30 40 50 and 12 34 56") == []


def test_long_local_parts_are_private_as_a_whole():
    address = "a.b" * 40 + "@mail.example.com"
    assert _found(f"to {address}") == [address]
