"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
stages except the last preserve the input columns, regardless of their names. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hazeline.llm import quality
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.documents import apply_preserving_columns
from hazeline.llm.expressions import WORD_PATTERN
from hazeline.llm.line_dedup import remove_repeated_lines
from hazeline.llm.mixing import block_texts, cycling_weights, mix_sources
from hazeline.llm.near_dedup import drop_near_duplicates
from hazeline.llm.queries import read_table
from hazeline.sources.scratch import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` predicts as clean (p >= 0.5).

    Texts that are null or contain no words are dropped. Scores depend only on the text, so
    duplicate rows are kept or dropped together. If no document is labelled clean, all rows are kept.
    """
    ratings = quality.ratings_from_labels(read_table(spark, sf_dir, "labels"))
    model = quality.fit_quality_model(docs, ratings)
    return apply_preserving_columns(
        docs, lambda df: quality.grade_documents(df, model, quality.CLEAN).where("keep")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans and drop documents left with no words as a result.

    A span qualifies if it has at least three lines or at least 50 words. The occurrence with the
    lowest id is kept, and ``n_chars`` is recomputed. Null or empty texts and rows without an id
    pass through unchanged. Duplicate rows of a document are not matched against each other.
    """
    is_emptied = (col("n_removed_lines") > 0) & ~col("text").rlike(WORD_PATTERN)
    deduped_df = apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).where(~is_emptied)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null texts, texts with no words and rows without an id are always kept. Duplicate rows of a
    document are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark``.

    Texts that are null or contain no words are kept, and an empty benchmark drops nothing. Rows
    without an id and duplicate rows are evaluated on their text like any other row.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into shards of text blocks with their ``doc_ids``.

    Source weights cycle through 1, 2, 3 in name order, with a null source last. Texts that are null
    or contain no words are never sampled. Rows without an id are eligible, and duplicate rows count
    as one document.
    """
    return block_texts(docs, mix_sources(docs, cycling_weights()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
