"""Test word- and byte-level passage deduplication against brute-force reference implementations."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import CORPORA, create_documents_df, nulls_last, generate_text
from tests.support import get_physical_plan
from tillhouse.llm import suffix_dedup
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.suffix_sorting import suffix_array


def build_dedup_result(
    tokens: list | bytes, duplicate_starts: list[int], length: int
) -> tuple:
    """Return the retained tokens, total count, removed count and removed (start, length) spans."""
    removed_mask = np.zeros(len(tokens), bool)
    for start in duplicate_starts:
        removed_mask[start : start + length] = True
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(tokens)), removed_mask.item)
        if is_removed
    )
    retained = [
        token for token, is_removed in zip(tokens, removed_mask) if not is_removed
    ]
    return (
        retained,
        len(tokens),
        int(removed_mask.sum()),
        tuple((run[0], len(run)) for run in runs),
    )


def reference_word_dedup(rows: list[tuple], window: int) -> Counter:
    first_doc_by_window, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        words = (text or "").encode().split()
        starts = range(len(words) - window + 1)
        first_doc_ids = [
            first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
            for i in starts
        ]
        retained, *stats = build_dedup_result(
            words, [i for i in starts if first_doc_ids[i] != doc_id], window
        )
        results[doc_id, b" ".join(retained).decode(), *stats] += 1
    return results


def reference_byte_dedup(rows: list[tuple], length: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        data, duplicate_starts = (text or "").encode(), []
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                duplicate_starts.append(i)
            seen.add(data[i : i + length])
        retained, *stats = build_dedup_result(data, duplicate_starts, length)
        results[doc_id, bytes(retained), *stats] += 1
    return results


def collect_results(df) -> Counter:
    return Counter((*row[:-1], tuple(map(tuple, row.spans))) for row in df.collect())


def generate_small_alphabet_rows(separator: str) -> list[tuple]:
    """Generate texts from a small alphabet to produce overlapping repeats of varying lengths."""
    rng = Random(1)
    texts = [
        separator.join(rng.choices("abé", k=rng.randrange(120))) for _ in range(40)
    ]
    return list(zip(rng.sample(range(100), 40), texts))


def test_word_dedup_matches_reference(spark, rows):
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, rows), shard_bytes=5000
    )
    assert collect_results(deduped_df) == reference_word_dedup(rows, 13)


@pytest.mark.parametrize(("window", "first_length"), [(1, 4), (6, 1), (8, 8), (50, 2)])
def test_word_dedup_matches_reference_across_window_sizes(spark, window, first_length):
    rows = generate_small_alphabet_rows(" ")
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, rows), window, first_length, 1000
    )
    assert collect_results(deduped_df) == reference_word_dedup(rows, window)


def test_word_dedup_requires_thirteen_matching_words(spark):
    words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, "\t".join(["own", *words[9:22]])),
    ]
    texts = dict(
        remove_repeated_windows(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: rows[0][1], 2: rows[1][1], 3: "own"}


def test_byte_dedup_matches_reference(spark, rows):
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), shard_bytes=5000
    )
    assert collect_results(deduped_df) == reference_byte_dedup(rows, 100)


@pytest.mark.parametrize(
    ("length", "block_fragments"), [(2, 10_000), (7, 50), (13, 10_000)]
)
def test_byte_dedup_matches_reference_across_match_lengths(
    spark, length, block_fragments
):
    rows = generate_small_alphabet_rows("")
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, block_fragments, 500
    )
    assert collect_results(deduped_df) == reference_byte_dedup(rows, length)


def test_skewed_keys_respect_block_size_limit(spark, monkeypatch):
    passage = generate_text(1, 20)
    original_split = suffix_dedup._split_crowded
    rows = [
        (n, f"{generate_text(n, 12, 4)} {passage} {generate_text(-n, 12, 4)}")
        for n in range(300)
    ]
    max_fragments_per_key = []

    def split_spy(*args):
        fragments_df = original_split(*args)
        max_fragments_per_key.append(
            max(count for _, count in fragments_df.groupBy("key").count().collect())
        )
        return fragments_df

    monkeypatch.setattr(suffix_dedup, "_split_crowded", split_spy)
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), block_fragments=40, shard_bytes=2000
    )
    assert collect_results(deduped_df) == reference_byte_dedup(rows, 100)
    assert max_fragments_per_key[0] <= 40


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_bucketed_join_avoids_shuffling_documents(spark, remove):
    plan = get_physical_plan(remove(create_documents_df(spark, CORPORA["ordinary"])))
    assert "Bucketed: true" in plan
    assert plan.count(") Exchange") == 1
    assert not [table for table in spark.catalog.listTables() if "shards" in table.name]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_sorts_all_suffixes(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected
