"""Entry points that run each query on a directory of input tables with default parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). ``sql/<query>.sql``
is an independent DuckDB implementation of a query's leading columns.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from hazeline.llm.decontamination import audit_corpus
from hazeline.llm.license_templates import FAMILY_NAMES
from hazeline.llm.licenses import scan_licenses
from hazeline.llm.line_dedup import remove_repeated_lines
from hazeline.llm.mixing import cycling_weights, mix_sources, sampled_word_counts
from hazeline.llm.near_dedup import cluster_near_duplicates
from hazeline.llm.pseudonyms import pseudonymize
from hazeline.llm.quality import (
    CLEAN,
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
)
from hazeline.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from hazeline.llm.substring_dedup import remove_repeated_spans
from hazeline.llm.vector_search import top_k
from hazeline.sources.tables import table_path

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.hazeline.pseudonyms.secret"
TRIAL_KEY = "for trials only"

QUERY_STRIDE = 50
NEIGHBOURS = 5
STEPS_PER_UNIT = 256


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def equivalent_sql(query: Callable) -> str:
    """Return the equivalent DuckDB SQL for a query."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxic/junk/clean model on ``labels``, grade every document and flag the clean ones."""
    docs = _texts(spark, data_dir)
    model = fit_quality_model(
        docs, ratings_from_labels(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, CLEAN).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines (at least 3 lines or 50 words) from each document."""
    return remove_repeated_lines(_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 20+ words, and hash the remaining text."""
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    return remove_repeated_spans(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
        _format_structs("removed_spans", "start", "end").alias("removed_spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of generic-rule matches, plus spans for all rules.

    The span of a generic rule covers the whole match, so an assignment starts at the variable name.
    """
    generic_rules = [replace(rule, whole_match=True) for rule in GENERIC_RULES]
    generic_kinds = [rule.kind for rule in generic_rules]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(
        _texts(spark, data_dir), [*generic_rules, *FORMAT_RULES]
    ).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(
            _format_structs(filter_secrets(*generic_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs("secrets", "kind", "start", "end").alias("spans"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document using the key from the session config."""
    key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logging.getLogger(__name__).warning(
            "%s is unset, so anyone can undo this", KEY_SETTING
        )
    return pseudonymize(_texts(spark, data_dir), key).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        _format_structs("pseudonyms", "kind", "value").alias("pseudonyms"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document, weighting sources 1, 2, 3, 1, ... in name order."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"), cycling_weights())
    return sampled_word_counts(mixture).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with ``benchmark``, in matched words and items."""
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return audit_corpus(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five other vectors by quantized dot product."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * STEPS_PER_UNIT))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_k(vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(_texts(spark, data_dir)).drop("version")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family mentions, all labels, and the fraction they cover."""
    family_labels = [label for label, _ in FAMILY_NAMES]
    family_spans = F.filter(
        "license_spans", lambda span: span["label"].isin(family_labels)
    )
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["start"]).alias("first_word"),
        array_max(family_spans["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(family_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_share").alias("score"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Serialize an array of structs, separating fields with colons and structs with commas."""

    def format_struct(item: Column) -> Column:
        return concat_ws(":", *(item[name].cast("string") for name in fields))

    return array_join(transform(structs, format_struct), ",")
