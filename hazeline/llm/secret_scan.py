"""Detect credentials with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled into a Boolean query over trigrams. Intersecting the postings of
those trigrams yields candidate documents, and the regex runs only on those candidates. A rule
with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from hazeline.llm.documents import DOCUMENT_KEY, annotate, select_versioned_docs
from hazeline.llm.expressions import bind, indices, or_empty
from hazeline.llm.trigram_query import ANY_TEXT, trigram_query

_CHUNK_BYTES = 512


@dataclass(frozen=True)
class Rule:
    """A detection rule: ``group`` of a Java regex captures a secret of at least ``min_length``.

    The group must end where the match ends, and ``pattern`` must not match the empty string.
    The reported span covers the capture group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: ?bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)
RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build ``(trigram, doc_id, version)`` postings for every byte trigram of the lowercased text.

    Store the index sorted by trigram to try new rules without rescanning the corpus. If it is not
    stored, Spark filters out the trigrams that no rule uses before the shuffle.
    """

    def split_into_chunks(data: Column) -> Column:
        n_chunks = ceil((length(data) - 2) / _CHUNK_BYTES).cast("int")
        return transform(
            indices(n_chunks),
            lambda i: substring(data, i * _CHUNK_BYTES + 1, _CHUNK_BYTES + 2),
        )

    # Binary values allow random access, whereas each substring of a string scans from its start.
    lowercase_bytes = lower("text").cast("binary")
    return (
        select_versioned_docs(docs)
        .select(
            *DOCUMENT_KEY,
            explode(bind(lowercase_bytes, split_into_chunks)).alias("chunk")
        )
        .withColumn("at", explode(sequence(lit(1), length("chunk") - 2)))
        .select(
            substring("chunk", col("at"), 3).cast("string").alias("trigram"),
            *DOCUMENT_KEY
        )
        .distinct()
    )


def find_candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that satisfy any rule's trigram query, with those rules' ``kinds``."""
    queries = [(rule.kind, trigram_query(rule.pattern)) for rule in rules]
    query_trigrams = sorted(set().union(*(query.trigrams() for _, query in queries)))
    candidate_kinds = [when(query.admits(col("held")), kind) for kind, query in queries]
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("trigram").alias("held"))
        .select(*DOCUMENT_KEY, array_compact(array(*candidate_kinds)).alias("kinds"))
        .where(size("kinds") > 0)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``version``, ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, with an exclusive end. The secret itself is not
    returned. Each rule finds its leftmost non-overlapping matches, then drops those shorter than
    ``min_length``; spans from different rules may overlap. Null and empty texts yield no matches,
    and rows with a null id are searched normally. ``index`` is the stored result of
    ``build_trigram_index`` for ``docs``.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule a kind of its own")
    full_scan_rules = [
        rule for rule in rules if trigram_query(rule.pattern) == ANY_TEXT
    ]
    indexed_rules = [rule for rule in rules if rule not in full_scan_rules]
    texts, match_dfs = select_versioned_docs(docs), []
    if indexed_rules:
        candidates = find_candidates(
            build_trigram_index(docs) if index is None else index, indexed_rules
        )
        match_dfs.append(
            _verify_candidates(annotate(texts, candidates, how="inner"), indexed_rules)
        )
    if full_scan_rules:
        full_scan_kinds = lit([rule.kind for rule in full_scan_rules])
        match_dfs.append(
            _verify_candidates(
                texts.withColumn("kinds", full_scan_kinds), full_scan_rules
            )
        )

    end_offset = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("ordinal")
    )
    return (
        reduce(DataFrame.unionByName, match_dfs)
        .distinct()
        .withColumn("end", end_offset)
        .where("long_enough")
        .select(
            *DOCUMENT_KEY, "kind", (col("end") - col("length")).alias("start"), "end"
        )
    )


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of ``find_secrets`` spans, sorted by start and then rule order."""
    rule_rank = array_position(lit([rule.kind for rule in rules]), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct("start", rule_rank.alias("rank"), "end", "kind"))
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    spans_by_doc = (
        find_secrets(docs, rules).groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))
    )
    return annotate(
        docs, spans_by_doc, lambda row: struct(or_empty(row["spans"]).alias("secrets"))
    )


def _verify_candidates(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules listed in each candidate's ``kinds`` and return one row per match."""
    rule_matches = [
        when(
            array_contains("kinds", rule.kind) & col("text").rlike(rule.pattern),
            _matches(rule),
        )
        for rule in rules
    ]
    return candidates.select(
        *DOCUMENT_KEY, inline(flatten(array_compact(array(*rule_matches))))
    )


def _matches(rule: Rule) -> Column:
    """Return a rule's matches; ``advance`` is the distance between consecutive match ends."""

    def get_lengths(texts: Column, alias: str) -> Column:
        return transform(texts, lambda text: length(text)).alias(alias)

    pattern = lit(rule.pattern)
    match_lengths = arrays_zip(
        get_lengths(split("text", pattern), "gap"),
        get_lengths(regexp_extract_all("text", pattern, 0), "whole"),
        get_lengths(regexp_extract_all("text", pattern, rule.group), "secret"),
    )
    return transform(
        F.filter(match_lengths, lambda lengths: lengths["whole"].isNotNull()),
        lambda lengths, ordinal: struct(
            lit(rule.kind).alias("kind"),
            ordinal.alias("ordinal"),
            (lengths["gap"] + lengths["whole"]).alias("advance"),
            lengths["whole" if rule.whole_match else "secret"].alias("length"),
            (lengths["secret"] >= rule.min_length).alias("long_enough"),
        ),
    )
