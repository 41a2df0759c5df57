"""Test benchmark matching against a reference edit distance. Items and typos are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_documents_equal,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan
from tillhouse.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_benchmark_items,
    substring_distance,
)

BENCHMARK_ITEM = "which of these rivers is the longest one in the old world"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    return min(row)


def benchmark(spark, items):
    return add_conflicting_columns(create_df(spark, "item_id long, text string", items))


def collect_matches(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.matches))) for row in df.collect())


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=5),
    st.text("ab", max_size=80),
    st.sampled_from([0, 0.1, 0.3, 0.45]),
)
def test_matcher_finds_all_matches_within_max_edit_distance(items, text, error_rate):
    distances = {
        item_id: reference_edit_distance(item, text)
        for item_id, item in enumerate(items)
    }
    expected = {
        n: edits
        for n, edits in distances.items()
        if edits <= len(items[n]) * error_rate
    }
    matcher = BenchmarkMatcher(enumerate(items), error_rate)
    assert dict(matcher.find(text)) == expected
    # In a long text, the same candidate matches are sparse enough to be verified individually.
    assert dict(matcher.find(text + "." * 20_000)) == expected


@pytest.mark.parametrize("unit", ["-", "0 ", "abc"])
def test_verification_cost_is_bounded_on_repetitive_text(monkeypatch, unit):
    item = unit * 40 + BENCHMARK_ITEM
    filler = unit * 3000
    scanned_lengths = []

    def distance_spy(pattern: str, text: str) -> int:
        scanned_lengths.append(len(text))
        return substring_distance(pattern, text)

    monkeypatch.setattr(
        "tillhouse.llm.decontamination.substring_distance", distance_spy
    )
    matcher = BenchmarkMatcher([(1, item)], 0.1)
    assert matcher.find(filler) == []
    assert sum(scanned_lengths) < 3 * len(filler)
    assert matcher.find(
        filler + BENCHMARK_ITEM.replace("rivers", "rvers") + filler
    ) == [(1, 1)]


@pytest.mark.parametrize("block_chars", [40, 10_000])
def test_finds_items_up_to_max_edit_distance(spark, block_chars):
    texts = [
        f"{generate_text(1, 30)} {BENCHMARK_ITEM.upper().replace(' ', '\n  ')}",
        "whxch of thse rivers is the lonngest one in tha old worlt",
        "whxch of thse rivers ix the lonngest one in tha old worlt",
        f"{generate_text(2, 20)}{BENCHMARK_ITEM}",
        BENCHMARK_ITEM[:30],
    ]
    benchmark_df = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (8, generate_text(2, 20)),
            (9, generate_text(3, 20)),
        ],
    )
    matches_df = find_benchmark_items(
        create_documents_df(spark, enumerate(texts)), benchmark_df, 0.1, block_chars
    )
    expected = [((7, 0),), ((7, 5),), (), ((7, 0), (8, 0)), ()]
    assert collect_matches(matches_df) == Counter(enumerate(expected))
    assert matches_df.columns.count("matches") == 1


def test_handles_edge_case_documents_and_items(spark, rows):
    leaks = [generate_text(81, 40), "but the end differs", generate_text(1, 60)]
    benchmark_df = benchmark(spark, [*zip([1, None, 3], leaks), (4, None), (5, " \n")])
    docs = create_documents_df(spark, rows)
    clean_rows = [
        row for row in rows if not any(leak in (row[1] or "") for leak in leaks)
    ]
    assert_documents_equal(drop_contaminated(docs, benchmark_df), docs, clean_rows)


def test_empty_benchmark_matches_nothing(spark):
    matches_df = find_benchmark_items(
        create_documents_df(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert collect_matches(matches_df) == Counter([(1, ())])


def test_plan_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(
            create_documents_df(spark, [(1, "a")]),
            benchmark(spark, [(1, BENCHMARK_ITEM)]),
        )
    )
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan
