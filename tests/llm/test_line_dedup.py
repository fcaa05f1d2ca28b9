"""Test that winnowing-based deduplication removes all repeated runs of lines and nothing else."""

import random
from itertools import combinations_with_replacement

import pytest

from hazeline.llm.line_dedup import (
    compute_fingerprints,
    remove_repeated_lines,
    find_repeated_windows,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    later_windows,
    with_clashing_columns,
)


def brute_force_line_dedup(texts: dict[int, str], min_run: int) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    nonblank = {
        key: [n for n, line in enumerate(lines[key]) if line.strip()] for key in lines
    }
    content = {
        doc_id: [lines[doc_id][n].strip() for n in indices]
        for doc_id, indices in nonblank.items()
    }
    result = []
    for doc_id, starts in sorted(later_windows(content, min_run).items()):
        line_nos = nonblank[doc_id]
        removed = {
            n for i in starts for n in range(line_nos[i], line_nos[i + min_run - 1] + 1)
        }
        retained_lines = [
            line for n, line in enumerate(lines[doc_id]) if n not in removed
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed)))
    return result


@pytest.mark.parametrize(("min_run", "alphabet"), [(1, 900), (2, 40), (3, 12), (6, 3)])
def test_matches_brute_force_window_comparison(spark, min_run, alphabet):
    rng = random.Random(min_run)
    pool = [f"line {n}{suffix}" for n in range(alphabet) for suffix in ("", " \r")] + [
        "",
        "\t",
    ]
    texts = {
        n - 20: "\n".join(rng.choices(pool, k=rng.randrange(1, 40))) for n in range(60)
    }
    result = remove_repeated_lines(documents(spark, texts.items()), min_run)
    expected = brute_force_line_dedup(texts, min_run)
    assert 100 < sum(n_removed for *_, n_removed in expected) < 1000
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed_lines") == expected


def test_detects_repeated_run_when_its_lines_first_appear_separately(spark):
    scattered = "\n".join(f"{line}\n{line}\n{line}\n{line}!" for line in "abcd")
    docs = documents(
        spark, [(1, scattered), (2, "x\na\nb\nc\nd"), (3, "y\nz\na\n\nb\nc\nd\n\nq")]
    )
    assert collect_sorted_rows(
        find_repeated_windows(docs), "doc_id", "source_id", "source_line"
    ) == [
        (3, 2, 1),
        (3, 2, 2),
    ]
    changed_df = remove_repeated_lines(docs).where("n_removed_lines > 0")
    assert collect_sorted_rows(changed_df, "text", "removed_runs") == [
        ("y\nz\n\nq", [(2, 6)])
    ]


def make_passage(*word_counts: int) -> str:
    """Build a passage of distinct synthetic lines with the given word counts."""
    return "\n".join(
        " ".join([f"w{n}"] * n_words) for n, n_words in enumerate(word_counts)
    )


@pytest.mark.parametrize(
    "sizes", [(60,), (30, 30), (59, 1), (1, 59), (50,), (25, 25)], ids=str
)
def test_keeps_only_first_occurrence_of_long_one_or_two_line_passage(spark, sizes):
    text = make_passage(*sizes)
    docs = documents(
        spark, [(1, f"{text}\nbetween\n{text}"), (2, text), (3, f"a\n{text}\nb")]
    )
    assert collect_sorted_rows(
        remove_repeated_lines(docs), "doc_id", "text", "n_removed_lines"
    ) == [
        (1, f"{text}\nbetween", len(sizes)),
        (2, "", len(sizes)),
        (3, "a\nb", len(sizes)),
    ]


def test_keeps_short_runs_below_min_words(spark):
    rows = list(
        enumerate([make_passage(49), make_passage(24, 25).replace(" ", " \t ")] * 2)
    )
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


@pytest.mark.parametrize(("min_run", "min_words"), [(3, 50), (5, 90)])
def test_matches_brute_force_over_all_run_lengths(spark, min_run, min_words):
    rng = random.Random(min_run)
    pool = [*make_passage(*range(1, 60, 4)).split("\n"), "", "\t"]
    texts = [rng.choices(pool, k=rng.randrange(1, 15)) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        nonblank, removed = [n for n, line in enumerate(lines) if line.strip()], set()
        for first, last in combinations_with_replacement(nonblank, 2):
            run = tuple(lines[n] for n in nonblank if first <= n <= last)
            if run in seen and (
                len(run) >= min_run or len(" ".join(run).split()) >= min_words
            ):
                removed.update(range(first, last + 1))
            seen.add(run)
        expected.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
            )
        )
    docs = documents(spark, [(n, "\n".join(lines)) for n, lines in enumerate(texts)])
    result = remove_repeated_lines(docs, min_run, min_words)
    assert collect_sorted_rows(result, "doc_id", "text") == expected


def test_only_window_minima_become_fingerprints(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(4000))))])
    assert compute_fingerprints(docs, min_run=7).count() == pytest.approx(1000, rel=0.1)


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (None, run),
        (1, run),
        (1, run),
        (2, run),
        (2, run),
        (2, "other"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, f"{long_text}\n{long_text}"), (6, "x\n" * 20_000 + "x")]
    result = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_clashing_columns_preserved(result)
    assert sorted((row.doc_id or 0, row.text, row.n_lines) for row in result) == [
        *(
            (0, run, 3),
            (1, run, 3),
            (1, run, 3),
            (2, "", 3),
            (2, "", 3),
            (2, "other", 1),
        ),
        *((3, None, 0), (4, "", 1), (5, long_text, 60_000), (6, "x", 20_001)),
    ]
