"""Test token encoding, counting and storage against the tokenizer libraries."""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    CORPORA,
    collect_multiset,
    create_documents_df,
    decode_token_ids,
    nulls_last,
    generate_text,
)
from tillhouse.llm import pfor
from tillhouse.llm.queries import COUNTING_TOKENIZER, END_ID, tokenizer_path
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillhouse.llm.tokenizing import TokenizerFile, WordEncoder
from tillhouse.session import map_concurrently

TEXT_FRAGMENTS = [*"aZ1 \t\n\x0b\x1c\x85 .'Σİ́好🙂", "'s", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(name):
    tokenizer_file = TokenizerFile.at(tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file.path)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS_STRATEGY)
    def check_encoding(texts):
        token_ids, offsets = tokenizer_file.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    check_encoding()


def test_multiword_token_is_not_split(word_tokenizer, tmp_path):
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    text = "an ice cream"
    reference_tokenizer.add_tokens(["ice cream"])
    reference_tokenizer.save(str(tmp_path / "phrases.json"))
    token_ids, _ = TokenizerFile.at(tmp_path / "phrases.json").encode(pa.array([text]))
    assert (
        token_ids.tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_eviction_preserves_token_ids(word_tokenizer, library_ids):
    encode = WordEncoder(Tokenizer.from_file(word_tokenizer), memory_bytes=4000)
    for text in (generate_text(seed, 80, vocabulary=300) for seed in range(20)):
        assert encode(pa.array([text]))[0].tolist() == library_ids(text)[:-1]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(1, 100),
    st.data(),
)
def test_pfor_round_trip(count, base_bits, outlier_bits, percentile, data):
    rng = np.random.default_rng(count)
    limits = np.where(rng.random(count) < 0.08, 1 << outlier_bits, 1 << base_bits)
    values = (rng.integers(1 << 32, size=count) % limits).astype(np.uint32)
    encoded = pfor.encode(values, percentile)
    start = data.draw(st.integers(0, 800))
    stop = data.draw(st.integers(0, 800))
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert pfor.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 16
    values[[5, 77]] = 2**32 - 1
    header_and_index_bytes = 16
    block_header_bytes = 8
    packed_bytes = 64
    exception_bytes = 16
    assert (
        len(pfor.encode(values))
        == header_and_index_bytes + block_header_bytes + packed_bytes + exception_bytes
    )
    with pytest.raises(ValueError):
        pfor.decode(b"not ours")


def test_token_files_round_trip(spark, rows, tmp_path, word_tokenizer, library_ids):
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), word_tokenizer, END_ID
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=nulls_last
    )
    assert Counter(
        (row.doc_id, *decode_token_ids(row.ids)) for row in stored_rows
    ) == Counter((doc_id, *library_ids(text)) for doc_id, text in rows)
    end_offsets = np.cumsum([len(row.ids) // 4 for row in stored_rows]).tolist()
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets


def test_token_files_support_range_reads_and_reject_overwrite(
    spark, tmp_path, word_tokenizer, library_ids
):
    texts = [generate_text(seed, 9000) for seed in range(24)]
    path = str(tmp_path)
    docs_df = create_documents_df(spark, enumerate(texts))
    token_stream = sum(map(library_ids, texts), [])
    write_token_files(docs_df, path, word_tokenizer, END_ID)
    assert spark.read.parquet(f"{path}/parts").count() > 1
    for start, stop in [
        (0, 1),
        (1000, 400_000),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert (
            decode_token_ids(b"".join(row.ids for row in chunks))
            == token_stream[start:stop]
        )
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, path, word_tokenizer, END_ID)


def test_token_counts_match_sentencepiece(spark, rows, tmp_path):
    path = tokenizer_path(COUNTING_TOKENIZER)
    encode = SentencePieceProcessor(model_file=path).encode
    assert collect_multiset(
        count_tokens(create_documents_df(spark, rows), path, str(tmp_path))
    ) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_only_distinct_cache_misses_are_appended(
    spark, tmp_path, word_tokenizer, library_ids
):
    rows = CORPORA["ordinary"]
    cache_path = str(tmp_path / "cache")
    tokenizer_copy = Path(shutil.copyfile(word_tokenizer, tmp_path / "moved.json"))

    def run_and_get_cache_size(batch: list[tuple], tokenizer) -> int:
        counts = collect_multiset(
            count_tokens(create_documents_df(spark, batch), tokenizer, cache_path),
            "doc_id",
            "n_tokens",
        )
        assert counts == Counter(
            (doc_id, len(library_ids(text)) - 1) for doc_id, text in batch
        )
        return spark.read.parquet(cache_path).count()

    distinct_count = len({text for _, text in rows})
    assert run_and_get_cache_size(rows[:10] * 2, word_tokenizer) == 10
    assert run_and_get_cache_size(rows, word_tokenizer) == distinct_count
    assert run_and_get_cache_size(rows, tokenizer_copy) == distinct_count
    tokenizer_copy.write_bytes(tokenizer_copy.read_bytes() + b"\n")
    assert run_and_get_cache_size(rows[:3], tokenizer_copy) == distinct_count + 3


def test_concurrent_jobs_can_share_a_cache(
    spark, tmp_path, word_tokenizer, library_ids
):
    rows = [(seed, generate_text(seed, 30)) for seed in range(40)]

    def check_token_counts(batch: list[tuple]) -> None:
        counts_df = count_tokens(
            create_documents_df(spark, batch), word_tokenizer, str(tmp_path)
        )
        expected = Counter(
            (doc_id, len(library_ids(text)) - 1) for doc_id, text in batch
        )
        assert collect_multiset(counts_df, "doc_id", "n_tokens") == expected

    map_concurrently(spark, check_token_counts, [rows[:20], rows[10:30], rows[20:]])
    cache_files = set(tmp_path.rglob("*.parquet"))
    check_token_counts(rows)
    assert set(tmp_path.rglob("*.parquet")) == cache_files
