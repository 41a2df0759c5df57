"""End-to-end test of the CLI subcommands, from synthetic web pages to token files."""

from tests.llm.support import collect_multiset, generate_text
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm.cli import main
from tillhouse.llm.token_files import read_token_files


def test_subcommands_convert_pages_to_packed_sequences(
    spark, tmp_path, word_tokenizer, library_ids
):
    clean_text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    leaked_text = generate_text(3, 60)
    texts = [
        clean_text,
        clean_text,
        clean_text.capitalize(),
        leaked_text,
        "$$$ " * 60,
        f"{other_text} {clean_text}",
    ]
    pages = [
        (n, f"http://site{n}.example", f"<nav>menu</nav><p>{t}")
        for n, t in enumerate(texts)
    ]
    tables = {
        "pages": create_df(spark, "page_id long, url string, html string", pages),
        "labels": create_df(
            spark, "doc_id long, label int", [(n, int(n != 4)) for n in range(6)]
        ),
        "benchmark": create_df(spark, "item_id long, text string", [(1, leaked_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))

    def run_cli(command: str, source: str, *options: object) -> str:
        main([command, *map(str, (tmp_path / source, tmp_path / command, *options))])
        return str(tmp_path / command)

    run_cli("extract", "pages")
    model_path = run_cli("fit-quality", "extract", "--labels", tmp_path / "labels")
    run_cli("filter-quality", "extract", "--model", model_path)
    run_cli("exact-dedup", "filter-quality")
    run_cli("near-dedup", "exact-dedup")
    run_cli("decontaminate", "near-dedup", "--benchmark", tmp_path / "benchmark")
    suffix_dedup_df = spark.read.parquet(run_cli("suffix-dedup", "decontaminate"))
    substring_dedup_df = spark.read.parquet(run_cli("substring-dedup", "decontaminate"))
    assert collect_sorted_rows(suffix_dedup_df, "doc_id", "n_removed") == [
        (1, 0),
        (5, len(clean_text.encode())),
    ]
    assert collect_sorted_rows(substring_dedup_df, "doc_id", "text") == [
        (1, clean_text),
        (5, other_text),
    ]

    tokenizer_args = ("--tokenizer", word_tokenizer)
    num_tokens = len(library_ids(clean_text) + library_ids(other_text))
    counts_path = run_cli(
        "count-tokens",
        "substring-dedup",
        *tokenizer_args,
        "--cache",
        tmp_path / "cache",
    )
    tokens_path = run_cli("tokenize", "substring-dedup", *tokenizer_args, "--end-id", 1)
    packed_path = run_cli(
        "pack", "substring-dedup", *tokenizer_args, "--end-id", 1, "--tiers", 16, 64
    )
    assert collect_multiset(
        spark.read.parquet(counts_path).selectExpr("sum(n_tokens + 1)")
    ) == {(num_tokens,): 1}
    assert collect_multiset(
        read_token_files(spark, tokens_path).selectExpr("sum(n_tokens)")
    ) == {(num_tokens,): 1}
    assert collect_multiset(
        spark.read.parquet(packed_path).selectExpr("sum(length(ids))")
    ) == {(4 * num_tokens,): 1}
