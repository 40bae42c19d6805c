"""Text cutting rules: hashtags, tokens, lines, ASCII stripping."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflux.functions.text import contains_any, hashtags, split_lines, strip_non_ascii, tokenize


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def py_hashtags(text):
    return [p for p in re.split(r"[ \r\n]", text) if "#" in p]


def py_lines(text):
    if text.endswith("\r"):
        text = text[:-1]
    return re.split(r"\r\n|\r|\n", text)


def py_strip(text):
    return "".join(ch for ch in text if ord(ch) < 128)


def test_hashtags_hand_cases(spark):
    values = [
        "#a #a #b",
        "C# #A #a, #",
        "no tags here",
        "##  #a#b\tx x.example/p#top",
        "line\r\n#end\r#cr\n#lf",
        "",
        None,
    ]
    got = _apply(spark, hashtags, values)
    assert got[0] == ["#a", "#a", "#b"]
    assert got[1] == ["C#", "#A", "#a,", "#"]
    assert got[2] == []
    assert got[3] == ["##", "#a#b\tx", "x.example/p#top"]
    assert got[4] == ["#end", "#cr", "#lf"]
    assert got[5] == []
    assert got[6] is None


def test_tokenize_hand_cases(spark):
    got = _apply(spark, tokenize, ["a  b ", "a\tb", "", " x"])
    assert got == [["a", "", "b", ""], ["a\tb"], [""], ["", "x"]]


def test_split_lines_hand_cases(spark):
    got = _apply(spark, split_lines, ["a\r\nb\rc\nd", "a\r", "a\n", "", "a\r\r", "a\r\n"])
    assert got == [["a", "b", "c", "d"], ["a"], ["a", ""], [""], ["a", ""], ["a", ""]]


def test_strip_non_ascii_hand_cases(spark):
    got = _apply(spark, strip_non_ascii, ["goéod \U0001F600", "\t\x01ok", "サ", None])
    assert got == ["good ", "\t\x01ok", "", None]


def test_contains_any_ignores_case(spark):
    def mentions(c):
        return contains_any(c, ["Match", "#"])

    got = _apply(spark, mentions, ["#x", "a MATCH b", "nothing", None, ""])
    assert got == [True, True, False, None, False]


_text = st.text(alphabet=st.sampled_from(list("ab#C, \t\r\néサ") + ["\U0001F600"]), max_size=40)


@settings(max_examples=15, deadline=None)
@given(st.lists(_text, min_size=1, max_size=60))
def test_text_functions_agree_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i",
        hashtags("s").alias("tags"),
        tokenize("s").alias("tokens"),
        split_lines("s").alias("lines"),
        strip_non_ascii("s").alias("ascii"),
        strip_non_ascii(strip_non_ascii("s")).alias("twice"),
    ).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.tags == py_hashtags(text)
        assert row.tokens == text.split(" ")
        assert row.lines == py_lines(text)
        assert row.ascii == py_strip(text) == row.twice
