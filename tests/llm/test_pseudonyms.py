"""Pseudonyms keep format, validity and linkage. All personal data here is made up for the test."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from hazeline.llm import feistel
from hazeline.llm.pseudonyms import pseudonymize, restore
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)

KEY = "made up for the test"
INVALID_VALUES = [
    *(
        "4111111111111112",
        "666-12-3456",
        "000-12-3456",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
    ),
    *(
        "2026-02-30",
        "1899-12-31",
        "2100-01-01",
        "13/01/2026",
        "x4111111111111111",
        "12345",
    ),
    *("DE00 3704 0044 0532 0130 00", "AB12ABCDEFGHIJKL", "0.4111111111111111", "a@b"),
]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    digits = map(int, extract_digits(value)[::-1])
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def passes_mod_97(value: str) -> bool:
    number = int("".join(str(int(c, 36)) for c in value[4:] + value[:4] if c != " "))
    return number % 97 == 1 and "02" <= value[2:4] <= "98"


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_mod_97,
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "phone": re.compile(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}|\+49 3\d \d{7}").fullmatch,
    "ip_address": ipaddress.IPv4Address,
    "date": date.fromisoformat,
    "email": re.compile(r"[A-Z][a-z]é\.\d{4}@mail\.example").fullmatch,
}


def generate_pii_samples(rng: random.Random) -> list[tuple[str, str]]:
    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    templates = {
        "card": [
            "4############",
            "5### #### #### ####",
            "37##-######-#####",
            "6" + "#" * 18,
        ],
        "iban": ["DE## #### #### #### #### ##", "GB##WEST##############"],
        "ssn": ["###-##-####"],
        "phone": ["+1 (###) 555-####", "+49 30 #######"],
        "email": ["Zoé.####@mail.example"],
    }
    samples = [
        (
            kind,
            next(
                filter(
                    VALIDATORS[kind],
                    iter(lambda template=template: fill_digits(template), None),
                )
            ),
        )
        for kind in templates
        for template in templates[kind]
    ]
    day = date(1900, 1, 1) + timedelta(rng.randrange(73_049))
    address = ipaddress.ip_address(rng.getrandbits(32))
    return [*samples, ("date", str(day)), ("ip_address", str(address))]


def test_pseudonyms_are_valid_unique_consistent_and_reversible(spark):
    rng = random.Random(0)
    samples = sorted(
        {sample for _ in range(25) for sample in generate_pii_samples(rng)}
    )
    rows = [(n, f"See {value}, é🌲 ({value}).") for n, (_, value) in enumerate(samples)]
    result = collect_sorted_rows(
        pseudonymize(documents(spark, rows), KEY), "doc_id", "text", "pseudonyms"
    )

    for (kind, value), (_, text, (first, second)) in zip(samples, result, strict=True):
        assert first == second and first.kind == kind and VALIDATORS[kind](first.value)
        assert first.value != value and shape(first.value) == shape(value)
        assert text == f"See {first.value}, é🌲 ({first.value})."
    assert len({text for _, text, _ in result}) == len(samples)
    pseudonymized_df = documents(spark, [row[:2] for row in result])
    assert collect_sorted_rows(restore(pseudonymized_df, KEY), "doc_id", "text") == rows
    assert not set(
        collect_sorted_rows(restore(pseudonymized_df, "another key"), "doc_id", "text")
    ) & set(rows)


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (212) 555-0100",
        "212.555.0100",
    ]
    texts += ["2024-02-29T08:00", "02/29/2024", "29.02.2024"]
    result = collect_sorted_rows(
        pseudonymize(documents(spark, enumerate(texts)), KEY), "doc_id", "text"
    )
    card, spaced_card, phone, dotted_phone, *dates = (text for _, text in result)
    assert card == extract_digits(spaced_card) and extract_digits(
        phone
    ) == "1" + extract_digits(dotted_phone)
    date_formats = ("%Y-%m-%dT08:00", "%m/%d/%Y", "%d.%m.%Y")
    assert (
        len({*map(datetime.strptime, dates, date_formats), datetime(2024, 2, 29)}) == 2
    )


def test_feistel_network_permutes_entire_domain(spark):
    fields = array(
        feistel.field(col("id") % 7 + 3, 3, 9),
        feistel.field(floor(col("id") / 7), 0, 99),
    )
    permuted_df = spark.range(700).select(
        "id", feistel.permute(fields, KEY, lit("tweak"))
    )
    permuted_ids = [
        low - 3 + 7 * high for _, (low, high) in collect_sorted_rows(permuted_df)
    ]
    assert sorted(permuted_ids) == list(range(700))
    assert sum(permuted_id == n for n, permuted_id in enumerate(permuted_ids)) < 8


def test_handles_edge_case_rows_and_invalid_values(spark):
    unchanged = [(1, None), (2, ""), (None, "no data"), *enumerate(INVALID_VALUES, 10)]
    rows = [*unchanged, *[(3, "é 10.0.0.1 " * 3000)] * 2]
    result = pseudonymize(with_clashing_columns(documents(spark, rows)), KEY).collect()
    assert_clashing_columns_preserved(result)
    assert {(row.doc_id, row.text) for row in result if not row.pseudonyms} == set(
        unchanged
    )
    first, second = (row for row in result if row.pseudonyms)
    assert first == second and first.text == f"é {first.pseudonyms[0].value} " * 3000
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, rows), "")
