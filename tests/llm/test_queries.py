"""Test corpus queries against equivalent DuckDB SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from hazeline.llm.__main__ import main
from tests.compare import assert_tables_equal, get_physical_plan

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES_WITH_SQL = [
    queries.near_duplicates,
    queries.substring_dedup,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.nearest_vectors,
    queries.license_scan,
]
BUILT_IN_ONLY_QUERIES = [
    queries.line_dedup,
    queries.secret_scan,
    queries.pseudonymized_texts,
]
ALL_QUERIES = [*QUERIES_WITH_SQL, *BUILT_IN_ONLY_QUERIES, queries.quality_grades]

# These texts and the credentials they contain are synthetic test data.
TEXT_WITH_SECRETS = f"é Token='{'0a' * 12}' AKIA{'X' * 16} ftp://me:made-up@host"
NUMBER_SEQUENCE_TEXT = " \x0b".join(map(str, range(30)))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n",
    f"\t{NUMBER_SEQUENCE_TEXT}\xa0 \x1c\x85\n",
    f"{NUMBER_SEQUENCE_TEXT} CC-by Apache\nlicense",
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": t}
        for n, t in enumerate([TEXT_WITH_SECRETS, *EDGE_CASE_TEXTS * 2], 1)
    ],
    "labels": [{"doc_id": -1}, {"doc_id": -2, "quality": 1, "toxic": 0}],
    "benchmark": [
        {"item_id": n, "text": t} for n, t in ((900, None), (99, "3 4"), (100, "cc BY"))
    ],
    "embeddings": [
        {"vec_id": -50 * n, "embedding": vector}
        for n, vector in enumerate(
            [None, [None] * 64, [float("nan")] * 64, [0.0] * 64], 1
        )
    ],
}


@pytest.fixture(scope="module", params=["sample with odd rows", "empty"])
def computed(request, spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)]
        )
        pq.write_table(
            table[:0] if request.param == "empty" else table,
            data_dir / f"{name}.parquet",
        )
    with ThreadPoolExecutor(5) as pool:
        yield data_dir, {
            q: pool.submit(lambda q=q: q(spark, str(data_dir)).toArrow())
            for q in ALL_QUERIES
        }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(computed, query):
    data_dir, futures = computed
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'"
            )
        expected = connection.sql(queries.equivalent_sql(query)).to_arrow_table()
    assert_tables_equal(futures[query].result().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query", [query for query in ALL_QUERIES if query not in QUERIES_WITH_SQL]
)
def test_query_returns_one_row_per_document(computed, query):
    data_dir, futures = computed
    expected = pq.read_table(data_dir / "documents.parquet", columns=["doc_id"])
    assert_tables_equal(futures[query].result().select(["doc_id"]), expected)


def test_secret_scan_digest_covers_only_generic_rules(computed):
    generic_spans = "assign:2:33,hex:9:33,access:35:55"
    for row in computed[1][queries.secret_scan].result().to_pylist():
        if row["doc_id"] < 0:
            spans = generic_spans if row["doc_id"] == -1 else ""
            assert row["n_assign"] == row["n_access"] == row["n_hex"] == bool(spans)
            assert row["base_sha256"] == sha256(spans.encode()).hexdigest()
            assert row["spans"] == (spans and f"{spans},url_password:65:72")


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are synthetic test data.
    texts = ["🌲 API_KEY : 'abcdef'", "password = abcde", f"{'0' * 23}apikey=abcdef"]
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), tmp_path / "documents.parquet"
    )
    rows = queries.secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:19", "", "hex:0:24,assign:23:36"]
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        sha256(s.encode()).hexdigest() for s in expected
    ]
    assert [row.n_assign for row in rows] == [1, 0, 1]


@pytest.mark.parametrize("query", [*BUILT_IN_ONLY_QUERIES, queries.source_mix])
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_root, query):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [queries.pseudonymized_texts, queries.license_scan])
def test_scan_does_not_shuffle(spark, data_root, query):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1


def test_cli_writes_query_result(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output = str(tmp_path / "licenses")
    main(["license_scan", "--data", data_dir, "--output", output])
    assert_tables_equal(
        spark.read.parquet(output), queries.license_scan(spark, data_dir)
    )
