"""Detect licence text by matching marked-up templates, in one pass without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, greatest, lit, sort_array

from hazeline.llm.documents import text_column, with_struct_fields
from hazeline.llm.expressions import TERM_PATTERN, covered_length
from hazeline.llm.license_templates import TEMPLATES
from hazeline.llm.template_automaton import Automaton
from hazeline.llm.words import Words, build_list_array, map_texts, build_struct_array

_SCAN_RESULT_SCHEMA = (
    "n_words long, license_spans array<struct<start: long, end: long, label: string>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Find all spans in each text that match one of the ``(label, template)`` pairs.

    ASCII case, whitespace and punctuation are ignored; a single differing word in the required text
    prevents a match. Adds ``n_words`` and:

    * ``license_spans``: ``start``, ``end`` (zero-based word offsets, end exclusive) and ``label``
      of each match that is not contained in a longer match of the same template;
    * ``licenses``: their distinct labels, sorted;
    * ``license_share``: the fraction of words that they cover.

    Null and empty texts have no words and a share of 0. Each row is scanned independently,
    regardless of its id.
    """
    if not templates:
        raise ValueError("give at least one template")
    labels = pa.array([label for label, _ in templates])
    automata = [Automaton.compile(template) for _, template in templates]
    vocabulary = sorted(set().union(*(automaton.terms() for automaton in automata)))
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, TERM_PATTERN, lower=True)
        vocab_indices = pc.index_in(
            words.strings(), pa.array(vocabulary, pa.large_binary())
        )
        term_ids = np.append(vocab_indices.fill_null(-1).to_numpy(), np.int32(-1))
        spans = [
            _maximal_spans(*automaton.spans(term_ids, term_to_id), words.bounds)
            for automaton in automata
        ]
        template_ids = np.repeat(
            np.arange(len(spans)), [len(starts) for starts, _ in spans]
        )
        starts, ends = map(np.concatenate, zip(*spans, strict=True))
        order = np.argsort(starts, kind="stable")
        row_indices = np.searchsorted(words.bounds, starts[order], "right") - 1
        matches = build_struct_array(
            start=starts[order] - words.bounds[row_indices],
            end=ends[order] - words.bounds[row_indices],
            label=labels.take(template_ids[order]),
        )
        return build_struct_array(
            n_words=words.counts,
            license_spans=build_list_array(row_indices, matches, len(texts)),
        )

    license_share = covered_length(col("license_spans")) / greatest("n_words", lit(1))
    matched_labels = sort_array(array_distinct("license_spans.label"))
    scanned = with_struct_fields(
        docs, map_texts(scan_batch, _SCAN_RESULT_SCHEMA, text_column())
    )
    return scanned.withColumns(
        {"licenses": matched_labels, "license_share": license_share}
    )


def _maximal_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop spans that cross a text boundary or are contained in another span."""
    in_bounds = ends <= bounds[np.searchsorted(bounds, starts, "right")]
    order = np.lexsort((-ends[in_bounds], starts[in_bounds]))
    starts = starts[in_bounds][order]
    ends = ends[in_bounds][order]
    is_maximal = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
    return starts[is_maximal], ends[is_maximal]
