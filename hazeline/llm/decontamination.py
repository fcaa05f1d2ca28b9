"""Find and drop documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hazeline.llm.documents import DOCUMENT_KEY, anti_join_findings
from hazeline.llm.expressions import (
    bind,
    covered_length,
    indices,
    or_empty,
    extract_terms,
)
from hazeline.llm.positional_index import build_index, find_phrases, indexed_documents
from hazeline.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SLOP = 3


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Explode each benchmark item into n-grams of ``window`` terms.

    A shorter item yields a single n-gram of all its terms; an empty item yields none.
    """

    def build_ngrams(terms: Column) -> Column:
        count = least(size(terms), greatest(size(terms) - window + 1, lit(1)))
        return transform(
            indices(count), lambda start: F.slice(terms, start + 1, window)
        )

    ngrams = bind(extract_terms(col("text").cast("string")), build_ngrams)
    return benchmark.select("item_id", explode(ngrams).alias("terms"))


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = SLOP,
) -> DataFrame:
    """Match ``benchmark`` (``item_id``, ``text``) against a stored ``build_index`` result.

    ASCII case and punctuation are ignored. For each indexed row, returns ``doc_id``, ``version``,
    ``n_words`` and:

    * ``n_hit``: the number of words covered by an exact n-gram match;
    * ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` of the words;
    * ``item_ids``: the items with an exact match;
    * ``near_item_ids``: the items that match only with up to ``slop`` intervening words.

    Null and empty texts have no words and are never contaminated. Rows with a null id are searched
    like any other. Items with a null id produce hits but are not listed; duplicates count once.
    """
    is_exact = col("gaps") == 0
    exact_item_ids = collect_set(when(is_exact, col("item_id")))
    hits = (
        find_phrases(index, benchmark_windows(benchmark, window), slop)
        .groupBy(struct(*DOCUMENT_KEY).alias("document"))
        .agg(
            covered_length(collect_set(when(is_exact, struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(exact_item_ids).alias("item_ids"),
            sort_array(array_except(collect_set("item_id"), exact_item_ids)).alias(
                "near_item_ids"
            ),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    is_contaminated = (n_hit > 0) & (n_hit * 100 >= col("n_words") * min_hit_percent)
    return (
        indexed_documents(index)
        .join(hits, struct(*DOCUMENT_KEY) == col("document"), "left")
        .select(
            *DOCUMENT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            is_contaminated.alias("contaminated"),
            *(
                or_empty(col(name)).alias(name)
                for name in ("item_ids", "near_item_ids")
            ),
        )
    )


def audit_corpus(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Index ``docs`` in the shared scratch directory and run ``measure_contamination``."""
    return measure_contamination(
        materialize_as_parquet(build_index(docs), "positional-index"),
        benchmark,
        **options,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated."""
    return anti_join_findings(
        docs, audit_corpus(docs, benchmark, **options).where("contaminated")
    )
