"""The comma splits agree with the JDK's String.split on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from popweave.functions import COMMA, COMMA_AND_SPACES, split_dropping_trailing

TEXT = st.text(alphabet=[",", " ", "a", "b", "\t"], max_size=12)


def jdk_split(text: str, pattern: str) -> list[str]:
    """String.split(pattern) with limit 0: the text itself when the pattern
    never matches, else the fields without the empty ones at the end."""
    if re.search(pattern, text) is None:
        return [text]
    fields = re.split(pattern, text)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_splits_match_the_jdk(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        split_dropping_trailing("v", COMMA).alias("comma"),
        split_dropping_trailing("v", COMMA_AND_SPACES).alias("spaced"),
    ).collect()
    for text, row in zip(texts, rows):
        assert row["comma"] == jdk_split(text, ","), text
        assert row["spaced"] == jdk_split(text, ", *"), text


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_limited_split_keeps_the_leading_fields(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(split_dropping_trailing("v", COMMA_AND_SPACES, 4).alias("f")).collect()
    for text, row in zip(texts, rows):
        full = jdk_split(text, ", *")
        assert row["f"][:3] == full[:3], text
        assert min(len(row["f"]), 3) == min(len(full), 3), text
