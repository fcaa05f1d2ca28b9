"""Grade documents by ordinal regression on hashed text features.

All grades share one weight per feature, so each document gets a single score that ordered
thresholds divide into grades. This yields an expected grade for ranking and the probability of
reaching a grade for filtering. The model is fitted on a bounded sample of rated documents and
applied to the whole corpus.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    when,
    xxhash64,
)

from hazeline.llm.documents import (
    DOCUMENT_KEY,
    select_versioned_docs,
    text_column,
    with_struct_fields,
)
from hazeline.llm.ordinal import fit_cumulative_link, tail_probabilities
from hazeline.llm.text_features import N_FEATURES, Features, hashed_features
from hazeline.llm.words import build_list_array, map_texts, build_struct_array

log = logging.getLogger(__name__)

TOXIC, JUNK, CLEAN = 0, 1, 2
MAX_EXAMPLES = 5000
MAX_TRAINING_BYTES = 32 << 20

_MODEL_SCHEMA = (
    "grades array<double>, thresholds array<double>, weights map<int, double>"
)


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and the nonzero feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: dict[int, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        spark.createDataFrame([vars(self)], _MODEL_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to grades: 0 is toxic, 1 non-toxic junk, 2 clean.

    Toxic is the lowest grade because only the outermost grades have unbounded score intervals. As a
    middle grade, texts with many insults would shrink the weights of those terms, letting a text
    with a single insult pass. The grade is null when a null flag leaves it undetermined.
    """
    non_toxic_grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, CLEAN)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_TRAINING_BYTES,
    penalty: float = 0.05,
) -> QualityModel:
    """Fit a model on ``ratings`` (``doc_id``, ``grade``), which may use any numeric scale.

    Training uses a pseudorandom sample of at most ``max_examples`` rated documents and at most
    ``max_bytes`` of text. Rows with a null id, text or grade are excluded; a document with two
    different ratings contributes one example for each. If the sample has fewer than two distinct
    grades, there is nothing to separate and the model has no weights.
    """
    examples = _sample_examples(docs, ratings, max_examples, max_bytes)
    entries = map_texts(
        _feature_lists, "array<struct<column: int, value: float>>", "text"
    )
    table = examples.select(*DOCUMENT_KEY, "grade", entries.alias("entries")).toArrow()
    table = table.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "grade")])
    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], {})

    feature_lists = table["entries"].combine_chunks()
    feature_ids, values = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    active_features, columns = np.unique(feature_ids, return_inverse=True)
    features = Features(
        pc.list_parent_indices(feature_lists).to_numpy(), columns, values
    )
    weights, thresholds = fit_cumulative_link(
        features, ranks, len(active_features), penalty
    )
    nonzero_weights = zip(
        active_features[weights != 0].tolist(),
        weights[weights != 0].tolist(),
        strict=True,
    )
    return QualityModel(grades.tolist(), thresholds.tolist(), dict(nonzero_weights))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``keep``.

    Text that is null or has no words gets the lowest grade with probability 1. Rows with a null id
    are graded normally. A model trained without any rating of ``min_grade`` or better cannot
    recognize a good document, so it returns null predictions and keeps every row rather than
    rejecting the whole corpus.
    """
    prediction_schema = "struct<expected_grade: double, tail_probability: double>"

    def predict(texts: pa.Array) -> pa.Array:
        weights = np.zeros(N_FEATURES, np.float32)
        weights[list(model.weights)] = list(model.weights.values())
        features = hashed_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        scores = np.where(
            has_words, features.dot(weights, len(texts)), np.finfo(np.float32).min
        )
        tail_probs = tail_probabilities(scores, model.thresholds)
        return build_struct_array(
            expected_grade=-np.diff(tail_probs) @ model.grades,
            tail_probability=tail_probs[
                :, np.searchsorted(model.grades, min_grade)
            ].copy(),
        )

    if any(grade >= min_grade for grade in model.grades):
        predictions = map_texts(predict, prediction_schema, text_column())
    else:
        log.warning(
            "no document was rated %s or better, so none is rejected", min_grade
        )
        predictions = lit(None).cast(prediction_schema)
    should_keep = coalesce(col("tail_probability") >= min_probability, lit(True))
    return with_struct_fields(docs, predictions).withColumn("keep", should_keep)


def _sample_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample training examples using only ids and sizes, to avoid shuffling the text."""
    texts = select_versioned_docs(docs).where(col("text").isNotNull())
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    # Cap the size, since a text of any length produces at most N_FEATURES features.
    capped_size = least(octet_length("text"), lit(N_FEATURES)).alias("size")
    candidates = (
        texts.select(*DOCUMENT_KEY, capped_size)
        .join(valid_ratings, "doc_id")
        .distinct()
    )
    sample = (
        candidates.orderBy(xxhash64("doc_id"), *DOCUMENT_KEY, "grade")
        .limit(max_examples)
        .toArrow()
    )
    n_examples = sum(
        total_bytes <= max_bytes
        for total_bytes in accumulate(sample["size"].to_pylist())
    )
    sampled_ratings = docs.sparkSession.createDataFrame(
        sample.slice(0, n_examples), candidates.schema
    )
    return texts.join(broadcast(sampled_ratings), list(DOCUMENT_KEY))


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows, columns, values = hashed_features(texts)
    order = np.argsort(rows, kind="stable")
    entries = build_struct_array(
        column=columns[order].astype(np.int32), value=values[order].astype(np.float32)
    )
    return build_list_array(rows[order], entries, len(texts))
