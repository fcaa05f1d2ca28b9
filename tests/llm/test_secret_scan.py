"""The trigram index loses no match. Every credential here is made up for the test."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.secret_scan import (
    RULES,
    Rule,
    find_candidates,
    find_secrets,
    scan_secrets,
    build_trigram_index,
)
from hazeline.llm.trigram_query import ANY_TEXT, TrigramQuery, trigram_query
from hazeline.sources.scratch import materialize_as_parquet
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret'",
        "toKen",
        " = ",
        ":",
        '"',
        " ",
        "\n",
    ),
    *("abc12", "abc123", "🌲é", "İ", "AKIA", "AKIA" + "Z" * 15, "AKIA" + "7" * 16),
    *("0a" * 12, "f" * 23),
    *(
        "ghp_" + "x" * 36,
        "-----BEGIN RSA PRIVATE KEY-----",
        "db://me:made-up@host",
        "." * 500,
    ),
]
PATTERNS = [rule.pattern for rule in RULES] + [
    *(
        r"ab+c{2}d",
        r"(foo|ba[rz])+quux",
        r"x(abc)?yz",
        r"[Hh]ello|wor.d",
        r"(ab){2,5}c*de",
    ),
    *(r"(?i)K[a-c]{4}é\d+end", r"one(two|)three", r"a{5}b{0,2}cde"),
]


def brute_force_secret_scan(text: str | None) -> list[tuple]:
    matches = [
        (match.start(rule.group), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match.group(rule.group)) >= rule.min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def admits(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(admits(part, text) for part in query.parts)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(database=None, deadline=None, max_examples=25)
@given(data=st.data())
def test_trigram_query_accepts_all_regex_matches(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert admits(trigram_query(pattern), text)


def test_extracts_required_trigrams_or_falls_back_to_match_all():
    assert trigram_query(r"AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert trigram_query(r"gh[op]_\w+").trigrams() == {"gho", "ho_", "ghp", "hp_"}
    for pattern in (
        r"[0-9a-f]{24,}",
        r"abc|\d+",
        r"(abc)?de",
        r"\p{L}abc",
        r"[a[b]]cde",
    ):
        assert trigram_query(pattern) == ANY_TEXT


def test_spans_match_brute_force_scan(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))) for n in range(300)
    ]
    rows += [(300 + n, "." * (500 + n) + "secret=abcdef") for n in range(16)]
    rows += [
        (None, "token=abcdef"),
        (400, None),
        (401, ""),
        (402, "token: token: abcdefg"),
    ]
    rows += [(403, "token=abcdef"), (403, "token=abcdef"), (403, " token=abcdefg")]
    rows += [(404, "é token=abcdef " * 20_000)]
    result = scan_secrets(with_clashing_columns(documents(spark, rows))).collect()
    assert_clashing_columns_preserved(result)
    assert len(result) == len(rows)
    assert all(row.secrets == brute_force_secret_scan(row.text) for row in result)
    assert len({span.kind for row in result for span in row.secrets}) == 6


def test_materialized_index_supports_new_rules_and_prunes_documents(spark):
    docs = documents(
        spark, [(1, "a PIN-1234"), (2, "spin in-law"), (3, "pi n-"), (4, "é")]
    )
    index = materialize_as_parquet(build_trigram_index(docs), "trigrams")
    rules = [Rule("pin", r"PIN-(\d{4})", group=1)]
    assert collect_sorted_rows(find_candidates(index, rules), "doc_id") == [(1,), (2,)]
    secrets_df = find_secrets(docs, rules, index)
    assert collect_sorted_rows(secrets_df, "doc_id", "kind", "start", "end") == [
        (1, "pin", 6, 10)
    ]
