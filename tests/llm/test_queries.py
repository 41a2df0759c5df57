"""Test the built-in queries and corpus pipeline on generated tables and edge cases."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CORPORA,
    collect_multiset,
    create_documents_df,
    generate_text,
)
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.simhash import fingerprint
from tillhouse.sources.folders import materialize


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return dict(
        queries.read_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture
def with_near_copies(spark, tables, tmp_path) -> str:
    """Return a data directory with added near-duplicate documents that differ only in whitespace."""
    docs_df = queries.read_table(spark, tables, "documents")
    near_duplicate_columns = {
        "doc_id": -1 - docs_df.doc_id,
        "text": F.concat("text", F.lit(" ")),
    }
    augmented_df = docs_df.union(
        docs_df.filter("doc_id < 20").withColumns(near_duplicate_columns)
    )
    augmented_df.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        queries.read_table(spark, tables, name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact", "substring"],
)
def test_dedup_query_matches_duckdb(spark, tables, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
    result_df = query(spark, tables)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())


def test_suffix_array_dedup_removes_all_bytes_from_later_duplicates(
    spark, tables, texts
):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for row in queries.suffix_array_dedup(spark, tables).collect():
        assert row.n_bytes == len(texts[row.doc_id].encode())
        if first_id_by_text[texts[row.doc_id]] < row.doc_id and row.n_bytes >= 100:
            assert (row.n_removed, row.n_spans) == (row.n_bytes, 1)


def test_fingerprints_are_formatted_as_unsigned_hex(spark, tables, texts):
    assert collect_multiset(
        queries.simhash_groups(spark, tables), "doc_id", "fingerprint"
    ) == Counter(
        (doc_id, f"{fingerprint(text.encode()) % 2**64:016x}")
        for doc_id, text in texts.items()
    )


def test_contamination_flags_verbatim_benchmark_items(spark, tables, texts):
    items = queries.read_table(spark, tables, "benchmark").collect()
    for row in queries.benchmark_contamination(spark, tables).collect():
        exact_match_ids = {
            item.item_id for item in items if item.text in texts[row.doc_id]
        }
        assert exact_match_ids <= set(row.item_ids)
        assert row.contaminated == bool(exact_match_ids) or row.min_distance > 0


def test_token_files_contain_full_token_stream(spark, tables, texts, library_ids):
    expected, start = Counter(), 0
    for doc_id in sorted(texts):
        token_ids = library_ids(texts[doc_id])
        expected[doc_id, start, len(token_ids), checksum(token_ids)] += 1
        start += len(token_ids)
    assert collect_multiset(queries.token_files(spark, tables)) == expected


def test_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, tables, "labels")
    held_out_df = (
        queries.quality_scores(spark, tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = held_out_df.collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.95
        )


def test_page_texts_extracts_article_element(spark, tables):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read_table(spark, tables, "pages").collect()
    assert collect_multiset(queries.page_texts(spark, tables)) == Counter(
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    )


def test_pipeline_filters_documents_and_packs_remaining_tokens(
    spark, with_near_copies, library_ids
):
    tables = with_near_copies
    docs_df = queries.read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, tables), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            collect_multiset(filtered_df) < collect_multiset(docs_df)
            and filtered_df.count() > 0.8 * docs_df.count()
        )
        docs_df = filtered_df
    tokens_by_doc = {row.doc_id: library_ids(row.text) for row in docs_df.collect()}
    packed_counts = Counter()
    for chunk in corpus_pipeline.run(spark, tables).collect():
        assert chunk.ids_crc32 == checksum(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


@pytest.mark.parametrize(
    ("corpus", "kept"), [("odd", [15, 10, 8, 12]), ("empty", [0, 0, 0, 0])]
)
def test_all_stages_handle_edge_case_rows(spark, tmp_path, library_ids, corpus, kept):
    labels_df = create_df(
        spark, "doc_id long, quality int", [(None, 0), (2004, None), (2008, 1)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_df(
        spark, "item_id long, text string", [(None, None), (1, generate_text(81, 40))]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = create_documents_df(spark, CORPORA[corpus])
    *filtered_dfs, chunks_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    for result_df, expected_count in zip(filtered_dfs, kept):
        rows = collect_multiset(result_df)
        assert result_df.dtypes == docs_df.dtypes
        assert rows <= collect_multiset(docs_df) and rows.total() == expected_count
    total_tokens = sum(len(library_ids(text)) for _, text in CORPORA[corpus])
    assert sum(chunk.length for chunk in chunks_df.collect()) == total_tokens
