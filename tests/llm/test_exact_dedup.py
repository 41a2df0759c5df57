"""Test exact deduplication against a reference implementation that groups by full text."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_documents_equal,
    collect_multiset,
    create_documents_df,
    generate_text,
)
from tillhouse.llm import documents as choosing
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def group_exact_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by text, with the row to keep last in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[row[1] or ""].append(row)
    return list(groups.values())


def test_assigns_every_row_to_its_duplicate_group(spark, rows):
    assert collect_multiset(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == Counter(
        (doc_id, group[-1][0], len(group), position == len(group))
        for group in group_exact_duplicates(rows)
        for position, (doc_id, _) in enumerate(group, 1)
    )


def test_keeps_one_row_per_group(spark, rows):
    docs = create_documents_df(spark, rows)
    assert_documents_equal(
        drop_exact_duplicates(docs),
        docs,
        [group[-1] for group in group_exact_duplicates(rows)],
    )


def test_distinguishes_texts_by_length_prefix_and_full_content(spark):
    texts = [
        "same start a",
        "same start b",
        "other text a",
        "same start a ",
        "same start a",
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, enumerate(texts)), 4, carry=["text"]
    )
    assert collect_multiset(result_df, "text", "keep_id") == Counter(
        zip(texts, [4, 1, 2, 3, 4])
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).toDF("key")
    candidates_df = spark.range(100_000).filter(
        choosing.might_contain_key(F.col("id"), keys_df)
    )
    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert candidates_df.count() < 17_000


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(choosing, "_MAX_SIEVE_WORDS", 1)
    rows = [(n, generate_text(n % 400, 5 + n % 400)) for n in range(700)]
    docs = create_documents_df(spark, rows)
    assert_documents_equal(drop_exact_duplicates(docs), docs, rows[300:])
    deduplicated_df = find_exact_duplicates(docs).filter("kept")
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in range(300, 700)
    )
