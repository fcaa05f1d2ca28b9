"""Test that each corpus pipeline stage removes only its target records. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hazeline.sources.scratch import materialize_as_parquet
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    words,
)

JUNK, NULL, EMPTY, COPY, NEAR_COPY, LEAK, QUOTING, LONG = range(200, 208)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_page(num_lines: int) -> str:
        return "\n".join(random_text(rng, 40) for _ in range(num_lines))

    def generate_junk_text() -> str:
        return generate_page(2).upper().replace(" ", "!! ")

    texts, benchmark_text = {
        n: generate_page(1 + n % 4) if n < 60 else generate_junk_text()
        for n in range(80)
    }, random_text(rng, 30)
    texts |= {
        JUNK: generate_junk_text(),
        NULL: None,
        EMPTY: "",
        COPY: texts[3],
        NEAR_COPY: f"{texts[4]} w1",
    }
    texts |= {
        LEAK: f"{generate_page(1)} {benchmark_text}",
        QUOTING: f"{generate_page(1)}\n{texts[2]}",
        LONG: generate_page(2000),
    }
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[7], (None, generate_page(1), "a")])
    )
    labels = [(n, int(n < 60), 0) for n in range(80)]
    tables = {
        "documents": docs.withColumns(
            {"n_chars": length("text").cast("long"), "keep": lit(7)}
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("pipeline")
    for name, df in tables.items():
        df.write.parquet(str(path / "full" / f"{name}.parquet"))
        df.limit(0).write.parquet(str(path / "empty" / f"{name}.parquet"))
    return path


def test_each_stage_removes_expected_content(spark, folder):
    data_dir = str(folder / "full")
    source_df = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    rows, dropped_ids = docs.collect(), []
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, data_dir), name)
        previous_rows, rows = rows, docs.collect()
        assert docs.schema == source_df.schema
        assert_clashing_columns_preserved(rows)
        assert all(row.keep == 7 and row.n_chars == len(row.text) for row in rows)
        dropped_ids.append(
            {row.doc_id for row in previous_rows} - {row.doc_id for row in rows}
        )
    assert dropped_ids == [
        {*range(60, 80), JUNK, NULL, EMPTY},
        {COPY},
        {NEAR_COPY},
        {LEAK},
    ]

    word_counts = {row.doc_id: len(words(row.text)) for row in rows}
    assert word_counts[QUOTING] == 40
    blocks = mix_stage(spark, docs, data_dir).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(word_counts)
    mixed_word_count = sum(len(words(block.text)) for block in blocks)
    assert mixed_word_count == pytest.approx(sum(word_counts.values()), abs=2)


@pytest.mark.parametrize("lines", [1, 2])
def test_removes_duplicate_passage_with_few_long_lines(spark, tmp_path, lines):
    rng = random.Random(lines)
    passage = "\n".join(random_text(rng, 60 // lines) for _ in range(lines))
    docs = documents(spark, [(1, passage), (2, passage), (3, f"own words\n{passage}")])
    result = corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, passage),
        (3, "own words"),
    ]


def test_empty_input_produces_empty_mix(spark, folder):
    mixed_df = corpus_pipeline.run(spark, str(folder / "empty"))
    assert mixed_df.isEmpty() and {"shard", "slot", "doc_ids", "text"} <= set(
        mixed_df.columns
    )
