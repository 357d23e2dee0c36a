from __future__ import annotations

import pytest

from courtcast.llm.secret_scan import find_secrets


# The keys are made up for this test.
@pytest.mark.parametrize(
    ("text", "key"),
    [
        ('private_key_for_production_server: "{}"', "iK2ZWeqhFWCEPyYngFb51yBMWXaSCrUZ"),
        ("credentials for customer-billing-service: {}", "oL8g5ubbbPIa84yRnBUbHoWC8FJowoRo"),
        ("the bearer is {}", "WDsbAJPglOUshVvUTGBGQmtsLFGzLcEp"),
    ],
)
def test_every_long_string_near_a_sensitive_word_is_measured(text, key):
    text = text.format(key)
    assert key in [text[s.start : s.end] for s in find_secrets(text) if s.kind == "novel"]
