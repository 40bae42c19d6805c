"""Personal data in many forms, all of it made up, is found and never left as it was."""

import time

import pytest

from postflux.llm import pii


@pytest.mark.parametrize("kind, value", [
    ("phone", "+33 1 23 45 67 89"), ("phone", "01 23 45 67 89"), ("phone", "+49 30 1234567"), ("phone", "0171 1234567"),
    ("phone", "+34 912 34 56 78"), ("phone", "+14155550123"), ("phone", "(030) 1234567"), ("phone", "(415) 555-0123"),
    ("ipv6", "2001:db8::1"), ("ipv6", "FE80:0:0:0:200:F8FF:FE21:67CF"), ("ip", "10.2.33.254"),
    ("secret", "ghp_16C7e42F292c6912E7710c838347Ae178B4a"), ("secret", "xoxb-123456789012-abcdefGHIJ"),
    ("name", "Dr. Anna Smith"), ("name", "My name is Anna Smith"), ("name", "Mr. Juan Carlos García López"),
    ("name", "Mrs. Ludwig van der Berg"), ("name", "Mr. 王伟"), ("name", "Ms Éé"), ("name", "Miss O'Neil-Ångström"),
])
def test_found_and_replaced(kind, value):
    text = f"Ask for {value}, or wait. Then go on."
    for key in ("one", "two"):
        new, found = pii.replaced(text, key)
        assert [e["kind"] for e in found] == [kind]
        assert value.endswith(found[0]["value"]) and found[0]["surrogate"] != found[0]["value"]
        assert len(new) == len(text) and new.endswith(", or wait. Then go on.")
        words = found[0]["value"].replace("-", " ").replace("'", " ").split()
        assert kind != "name" or not {w for w in words if w not in pii.PARTICLES and len(w) > 1} & set(new.replace("-", " ").split())


@pytest.mark.parametrize("text", [
    "at 12:30:45 on 01-02-2023 10:15", "std::vector a::b", "pages 0123", "version 0.12.3456", "Dr. who", "my name is secret", "in 2001 30 000 people",
])
def test_other_text_stays(text):
    assert pii.replaced(text, "key") == (text, [])


def test_long_values_take_little_time():
    start = time.perf_counter()
    for text in ("a%" * 40_000, "token=" + "ab1" * 40_000, "Mr a " * 40_000, "0 1" * 40_000, "a:" * 40_000, "+1-" * 40_000):
        pii.replaced(text, "key")
    assert time.perf_counter() - start < 6


def test_no_value_keeps_its_place():
    for size in (2, 3, 10, 997):
        found = [pii.permuted(i, size, b"k") for i in range(size)]
        assert sorted(found) == list(range(size)) and all(i != n for i, n in enumerate(found))
