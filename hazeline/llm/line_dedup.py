"""Delete later copies of runs of lines, found by winnowing. Built-in functions only.

1. Every window of ``min_run`` lines selects its smallest line hash as a fingerprint. Equal runs of
   that length or more therefore share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing",
   SIGMOD 2003), although only about ``2 / (min_run + 1)`` of all lines are selected.
2. Positions are joined on their fingerprint, and those that share it with no other are dropped.
3. A match is extended backwards and forwards, in every way that makes it ``min_run`` lines long.
   Positions are grouped by what they extend to and compared with the earliest of their group, so
   a line that stands in a third of all documents yields no pairs.
4. The extended matches of neighbouring fingerprints overlap and join up into whole runs.

A line can be a whole paragraph, so a run too short to fill a window still counts if it has
``min_words`` words. Each such run is a fingerprint of its own and needs no extending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    btrim,
    col,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    select_versioned_docs,
    text_column,
)
from hazeline.llm.expressions import bind, indices, or_empty, extract_words
from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize_as_parquet

MIN_RUN = 3
MIN_WORDS = 50

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete every long run of lines that also starts earlier in the corpus.

    Long means at least ``min_run`` lines, or at least ``min_words`` words on however few lines.
    Earlier means in a document with a smaller id, or further up in the same one. Runs are judged on
    the input. Lines end at a line feed and are compared without the white space around them. Blank
    lines do not count, and go only if they lie inside a run.

    ``text`` is replaced by the remaining lines, and ``n_lines``, ``n_removed_lines`` and
    ``removed_runs`` (first and last line, from 0) are added. A null text stays null and has no
    lines; an empty one has one blank line. A row without an id is neither changed nor compared.
    """
    lines = flatten(collect_set(sequence("first_line", "last_line")))
    removed = (
        find_repeated_windows(docs, min_run, min_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(array_distinct(lines)).alias("lines"))
    )
    return annotate(docs, removed, lambda found: _drop_lines(or_empty(found["lines"])))


def find_repeated_windows(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """The windows that occur earlier, with ``source_id`` and ``source_line`` of the first time."""
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    positions = materialize_as_parquet(
        compute_fingerprints(docs, min_run, min_words), "line-fingerprints"
    )
    shared = (
        positions.groupBy("fingerprint").count().where(col("count") > 1).drop("count")
    )
    matches = join_summary(positions, shared, ["fingerprint"]).select(
        *DOCUMENT_KEY, "fingerprint", inline(_candidate_windows(min_run))
    )

    place = struct(*DOCUMENT_KEY, "first_line")
    same_lines = ["fingerprint", "extension"]
    earliest = F.min(place).alias("source")
    sources = matches.groupBy(*same_lines).agg(earliest, count("*").alias("n"))
    return (
        join_summary(matches, sources.where(col("n") > 1), same_lines)
        .where(place > col("source"))
        .select(
            *DOCUMENT_KEY,
            "first_line",
            "last_line",
            col("source.doc_id").alias("source_id"),
            col("source.first_line").alias("source_line"),
        )
    )


def compute_fingerprints(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per selected line, and per run that has ``min_words`` words but fills no window.

    ``context`` has the hash, number and word count of the lines around that line, or of the run.
    """

    def winnow(lines: Column) -> Column:
        def smallest(start: Column) -> Column:
            hashes = F.slice(lines, start + 1, min_run)["hash"]
            return start + array_position(hashes, array_min(hashes)).cast("int") - 1

        def with_context(at: Column) -> Column:
            first = greatest(at - min_run + 1, lit(0))
            context = F.slice(lines, first + 1, at - first + min_run)
            return struct(
                lines[at]["hash"].alias("fingerprint"), context.alias("context")
            )

        selected = array_distinct(
            transform(indices(size(lines) - min_run + 1), smallest)
        )
        return transform(selected, with_context)

    def of_all_lengths(lines: Column) -> Column:
        passages = (
            _passage_fingerprints(lines, length, min_words)
            for length in range(1, min_run)
        )
        return concat(winnow(lines), *passages)

    comparable = select_versioned_docs(docs).where(col("doc_id").isNotNull())
    return comparable.select(
        *DOCUMENT_KEY, inline(bind(_hashed_lines(), of_all_lengths))
    )


def _passage_fingerprints(lines: Column, length: int, min_words: int) -> Column:
    """The fingerprints of the runs of ``length`` lines that have ``min_words`` or more words."""

    def has_enough_words(run: Column) -> Column:
        return (
            aggregate(run["words"], lit(0), lambda total, words: total + words)
            >= min_words
        )

    def with_context(run: Column) -> Column:
        return struct(xxhash64(run["hash"]).alias("fingerprint"), run.alias("context"))

    starts = indices(size(lines) - length + 1)
    runs = transform(starts, lambda start: F.slice(lines, start + 1, length))
    return transform(F.filter(runs, has_enough_words), with_context)


def _hashed_lines() -> Column:
    def hashed(line: Column, number: Column) -> Column:
        words = size(extract_words(line)).alias("words")
        described = struct(xxhash64(line).alias("hash"), number.alias("line"), words)
        return when(line != "", described)

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    return array_compact(transform(trimmed, hashed))


def _candidate_windows(min_run: int) -> Column:
    """The windows around a fingerprint that selected it, or its whole run if that is shorter."""
    starts = indices(size("context") - min_run + 1)
    windows = transform(starts, lambda start: F.slice("context", start + 1, min_run))
    selecting = F.filter(
        windows, lambda lines: array_min(lines["hash"]) == col("fingerprint")
    )
    return transform(
        when(size("context") < min_run, array("context")).otherwise(selecting),
        lambda window: struct(
            xxhash64(window["hash"]).alias("extension"),
            window[0]["line"].alias("first_line"),
            element_at(window, -1)["line"].alias("last_line"),
        ),
    )


def _drop_lines(removed: Column) -> Column:
    """The result columns of a document, given the ascending numbers of the lines that go."""

    def run_ends(step: int) -> Column:
        return array_except(removed, transform(removed, lambda line: line + step))

    def describe(lines: Column) -> Column:
        kept = transform(
            array_except(indices(size(lines)), removed), lambda at: lines[at]
        )
        runs = arrays_zip(
            run_ends(1).alias("first_line"), run_ends(-1).alias("last_line")
        )
        text = when(size(removed) > 0, array_join(kept, "\n")).otherwise(text_column())
        return struct(
            text.alias("text"),
            size(or_empty(lines)).cast("long").alias("n_lines"),
            size(removed).cast("long").alias("n_removed_lines"),
            runs.alias("removed_runs"),
        )

    return bind(split(text_column(), "\n"), describe)
