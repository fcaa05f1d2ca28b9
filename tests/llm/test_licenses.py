"""Template automata against regular expressions. The notices here are made up for the test."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.license_templates import TEMPLATES
from hazeline.llm.licenses import scan_licenses
from hazeline.llm.template_automaton import Automaton
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)


def joined(parts: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def optional(part: tuple[str, str]) -> tuple[str, str]:
    return f"<<beginOptional>>{part[0]}<<endOptional>>", f"(?:{part[1]})?"


# Pairs of template markup and the equivalent regex, assuming single-letter words.
TEMPLATE_PARTS = st.recursive(
    st.sampled_from([("a", "a"), ("B,", "b"), ("<<var;words=0-2>>", ".{0,2}")]),
    lambda children: st.lists(children, max_size=3).map(joined).map(optional),
    max_leaves=5,
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEMPLATE_PARTS, max_size=4).map(joined), st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(template, text):
    markup, pattern = joined([optional(("b", "b")), ("a", "a"), template])
    token_ids = np.array([*text.encode(), -1])
    spans = Automaton.compile(markup).spans(token_ids, {b"a": ord("a"), b"b": ord("b")})
    assert [span for span in zip(*spans, strict=True) if span[1] <= len(text)] == [
        (start, end)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    ]


@pytest.mark.parametrize(
    "markup",
    [
        *("", "<<var>> a", "<<beginOptional>> a <<endOptional>>"),
        *("a <<endOptional>>", "a <<beginOptional>> b", "a <<unknown>>"),
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_templates_match_variants_but_not_altered_wording(spark):
    rows = []
    for label, template in TEMPLATES:
        substituted = re.sub(r"<<var.*?>>", "Someone", template)
        minimal = re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", substituted)
        altered = re.sub(r"\w+(?=\W*$)", "other", minimal)
        variants = [
            minimal,
            re.sub("<<.*?>>", "", substituted).upper().replace(" ", "\n * "),
            altered,
        ]
        rows += [
            (doc_id, f"Before. {text} After.", label)
            for doc_id, text in enumerate(variants)
        ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (row.source in row.licenses) == (row.doc_id < 2), row.text
        assert not {"bsd-2-clause", "bsd-3-clause"} <= set(row.licenses)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "under the MIT"),
        (2, "License"),
        (3, None),
        (4, ""),
        (None, "cc cc-BY-nc 4.0 é"),
    ]
    rows += [(5, "x " * 300_000 + "mit license")] * 2 + [
        (6, "submit license, MİT license")
    ]
    single_partition_df = documents(spark, rows, partitions=1).sortWithinPartitions(
        "doc_id"
    )
    scanned_df = scan_licenses(with_clashing_columns(single_partition_df))
    assert_clashing_columns_preserved(scanned_df.collect())
    assert collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "license_spans", "license_share"
    ) == [
        (None, 7, [(1, 3, "cc-by"), (1, 6, "cc-by-nc")], 5 / 7),
        *((1, 3, [], 0), (2, 1, [], 0), (3, 0, [], 0), (4, 0, [], 0)),
        *[(5, 300_002, [(300_000, 300_002, "mit")], 2 / 300_002)] * 2,
        (6, 4, [], 0),
    ]
