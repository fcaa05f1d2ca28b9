"""Test the ordinal quality model on known parameters, held-out documents and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hazeline.llm import quality
from hazeline.llm.ordinal import fit_cumulative_link
from hazeline.llm.quality import CLEAN, JUNK, TOXIC, QualityModel
from hazeline.llm.queries import read_table
from hazeline.llm.text_features import N_FEATURES, Features, hashed_features
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)

KEYWORD_BY_GRADE = {1.0: "awful", 2.5: "dull", 4.0: "decent", 5.0: "superb"}


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0, 0, 0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    matrix = rng.random((20_000, 5)) < 0.4
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = Features(*np.nonzero(matrix), np.ones(matrix.sum()))
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        features, grades, 5, penalty=0.5
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_held_out_grades_and_keeps_clean_documents(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    ratings = quality.ratings_from_labels(labels)
    model = quality.fit_quality_model(docs, ratings.where("doc_id % 3 > 0"))
    held_out_df = docs.join(ratings.where("doc_id % 3 = 0"), "doc_id")
    graded_df = quality.grade_documents(held_out_df, model, CLEAN)
    means = graded_df.toPandas().groupby("grade")[["keep", "expected_grade"]].mean()
    assert (
        means.keep[CLEAN] > 0.99
        and means.keep[TOXIC] < 0.03
        and means.keep[JUNK] < 0.05
    )
    assert list(means.expected_grade) == pytest.approx([TOXIC, JUNK, CLEAN], abs=0.25)


def test_rejects_most_toxic_documents_with_small_training_set(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    ratings = quality.ratings_from_labels(labels)
    model = quality.fit_quality_model(
        docs, ratings.where("doc_id % 3 > 0"), max_examples=400
    )
    held_out_df = docs.join(ratings.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = (
        quality.grade_documents(held_out_df, model, CLEAN)
        .toPandas()
        .groupby("grade")
        .keep.mean()
    )
    assert (
        keep_rates[CLEAN] > 0.98 and keep_rates[TOXIC] < 0.1 and keep_rates[JUNK] < 0.1
    )


def test_inflections_share_a_feature_absent_from_unrelated_words():
    rows, columns, _ = hashed_features(pa.array(["insulted", "insulting", "applauded"]))
    first, second, unrelated = (set(columns[rows == row]) for row in range(3))
    assert len(first & second - unrelated) == 1


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["buy buy", "buy now", None, "now", "", "now now now éclairs"]
    weights = np.random.default_rng(0).normal(size=N_FEATURES)
    unbatched_scores = [
        hashed_features(pa.array([text], pa.string())).dot(weights, 1)[0]
        for text in texts
    ]
    assert hashed_features(pa.array(texts)).dot(weights, len(texts)) == pytest.approx(
        unbatched_scores
    )


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(0)
    grades = list(KEYWORD_BY_GRADE) * 50
    rows = [
        (n, f"{random_text(rng, 20, 99)} {KEYWORD_BY_GRADE[grade]}")
        for n, grade in enumerate(grades)
    ]
    rows += [rows[0], (None, "superb"), (900, None), (901, "")]
    docs = with_clashing_columns(documents(spark, rows))
    edge_case_ratings = [
        (0, 1.0),
        (None, 5.0),
        (1, None),
        (900, 5.0),
        (901, 1.0),
        (999, 3.0),
    ]
    return docs, spark.createDataFrame(
        [*enumerate(grades), *edge_case_ratings], ["doc_id", "grade"]
    )


def test_custom_scale_model_round_trips_and_grades_edge_case_rows(
    spark, rated, tmp_path
):
    model = quality.fit_quality_model(*rated)
    assert model.grades == list(KEYWORD_BY_GRADE) and model.thresholds == sorted(
        model.thresholds
    )
    model.save(spark, str(tmp_path / "model"))
    assert QualityModel.load(spark, str(tmp_path / "model")) == model

    filler = random_text(random.Random(1), 20, 99)
    rows = [
        (None, f"{filler} {word}", str(grade))
        for grade, word in KEYWORD_BY_GRADE.items()
    ]
    rows += [
        (1, None, "1"),
        (2, "", "1"),
        (2, " \n", "1"),
        (3, "awful " * 300_000, "1"),
    ]
    graded_rows = quality.grade_documents(
        with_clashing_columns(documents(spark, rows * 2)), model, 3
    ).collect()
    assert_clashing_columns_preserved(graded_rows)
    for row in graded_rows:
        assert row.expected_grade == pytest.approx(float(row.source), abs=0.4)
        assert row.keep == (row.tail_probability >= 0.5) == (float(row.source) >= 3)


def test_training_sample_is_bounded_and_independent_of_partitioning(rated):
    docs, ratings = rated
    assert len(quality.fit_quality_model(docs, ratings, max_examples=1).grades) == 1
    assert quality.fit_quality_model(docs, ratings, max_bytes=10).weights == {}
    first, second = (
        quality.fit_quality_model(docs.repartition(n), ratings, 50) for n in (1, 5)
    )
    assert first == second


def test_keeps_documents_when_trained_on_no_grades_or_one_passing_grade(spark, rated):
    docs, ratings = rated
    for predicate, expected in (
        (lit(False), (None, None)),
        (col("grade") == 4, (4, 1)),
    ):
        model = quality.fit_quality_model(docs, ratings.where(predicate))
        graded_df = quality.grade_documents(documents(spark, [(1, "text")]), model, 3)
        assert collect_sorted_rows(
            graded_df.where("keep"), "expected_grade", "tail_probability"
        ) == [expected]


def test_keeps_documents_when_trained_only_on_failing_grades(rated, caplog):
    docs, ratings = rated
    model = quality.fit_quality_model(docs, ratings.where("grade < 3"))
    graded_df = quality.grade_documents(docs, model, 3)
    assert set(collect_sorted_rows(graded_df, "tail_probability", "keep")) == {
        (None, True)
    }
    assert "none is rejected" in caplog.text


def test_maps_label_flags_to_grades(spark):
    flags = [(0, 0, 0), (1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 0)]
    flags += [(6, 0, 1), (7, None, 1)]
    labels = spark.createDataFrame(flags, "doc_id long, quality int, toxic int")
    grades = [
        grade for _, grade in collect_sorted_rows(quality.ratings_from_labels(labels))
    ]
    assert grades == [JUNK, None, TOXIC, CLEAN, None, None, TOXIC, TOXIC]
