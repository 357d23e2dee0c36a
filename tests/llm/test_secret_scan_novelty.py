from __future__ import annotations

import random
import string

from courtcast.llm.secret_scan import find_secrets

ORDINARY = (
    "Donaudampfschifffahrtsgesellschaft counterrevolutionaries Geschwindigkeitsbegrenzung anticonstitutionnellement "
    "institucionalización uncharacteristically /recipes/roasted-turkey-with-cranberries environment_variable_name "
    "getAuthorizationHeaderValue otorrinolaringologist https-www-example-org-articles"
).split()


def _novel(text: str) -> list[str]:
    return [text[s.start : s.end] for s in find_secrets(text) if s.kind == "novel"]


def test_long_ordinary_words_are_no_secrets():
    for word in ORDINARY:
        assert _novel(f"The key and the token for {word} were shown to the author") == []
        assert _novel(f"Schlüssel, auth: {word}") == []


def test_random_keys_near_a_sensitive_word_are_found():
    rng = random.Random(3)  # the keys are made up for this test
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in (16, 20, 32, 40) for _ in range(25)]
    found = [_novel(f"{before} {key} {after}") == [key] for key in keys for before, after in (("the apiKey is", "now"), ("use", "as the token"))]
    assert sum(found) >= 0.97 * len(found)
    assert not any(_novel(f"the author saw a turkey {key} and a monkey") for key in keys)
