"""CLI with one subcommand per operator. Each reads Parquet input and writes to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.llm.decontamination import ERROR_RATE, drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.packing import CONTEXT_TIERS, pack_documents
from tillhouse.llm.quality import QualityClassifier
from tillhouse.llm.queries import MAX_BIT_DISTANCE, QUALITY_THRESHOLD
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import write_token_files
from tillhouse.session import build_session

# An operator takes the input DataFrame and the parsed arguments. It returns the DataFrame to
# write, or None if it writes its own output.
Operator = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    result = arguments.run(
        build_session(arguments.master).read.parquet(arguments.input), arguments
    )
    if result is not None:
        result.write.parquet(arguments.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="python -m tillhouse.llm", description="Prepare training text."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, run: Operator, tokenizes: bool = False) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "input", help="a Parquet table of doc_id and text, or of pages"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        if tokenizes:
            subparser.add_argument(
                "--tokenizer", required=True, help="a file on every machine"
            )
        return subparser

    add("extract", _extract)
    add("exact-dedup", _exact_dedup)
    add("near-dedup", _near_dedup).add_argument(
        "--bits", type=int, default=MAX_BIT_DISTANCE
    )
    add("substring-dedup", _substring_dedup).add_argument(
        "--words", type=int, default=13
    )
    add("suffix-dedup", _suffix_dedup).add_argument("--bytes", type=int, default=100)

    subparser = add("fit-quality", _fit_quality)
    subparser.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and label"
    )
    subparser.add_argument(
        "--metadata", nargs="*", default=[], help="further columns to learn from"
    )
    subparser = add("filter-quality", _filter_quality)
    subparser.add_argument("--model", required=True, help="the output of fit-quality")
    subparser.add_argument("--threshold", type=float, default=QUALITY_THRESHOLD)

    subparser = add("decontaminate", _decontaminate)
    subparser.add_argument(
        "--benchmark", required=True, help="a Parquet table of item_id and text"
    )
    subparser.add_argument("--error-rate", type=float, default=ERROR_RATE)

    add("count-tokens", _count_tokens, tokenizes=True).add_argument(
        "--cache", required=True
    )
    tokenize = add("tokenize", _tokenize, tokenizes=True)
    pack = add("pack", _pack, tokenizes=True)
    for subparser in (tokenize, pack):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="follows each document"
        )
    pack.add_argument("--tiers", type=int, nargs="+", default=CONTEXT_TIERS)
    pack.add_argument("--devices", type=int, default=8)
    return parser


def _extract(pages: DataFrame, arguments: Namespace) -> DataFrame:
    """Convert HTML pages (page_id, url, html) to documents by extracting their main text."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _exact_dedup(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Drop near-duplicates by SimHash Hamming distance, keeping one document per group."""
    return drop_near_duplicates(docs, max_distance=arguments.bits)


def _substring_dedup(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Remove word n-grams that also occur in a document with a lower doc_id."""
    return remove_repeated_windows(docs, arguments.words)


def _suffix_dedup(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Remove byte sequences that also occur at an earlier offset in the corpus."""
    return remove_repeated_bytes(docs, arguments.bytes)


def _fit_quality(docs: DataFrame, arguments: Namespace) -> None:
    """Fit and save a quality classifier."""
    labels = docs.sparkSession.read.parquet(arguments.labels)
    classifier = QualityClassifier.fit(docs, labels, arguments.metadata)
    classifier.save(docs.sparkSession, arguments.output)


def _filter_quality(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Filter documents using a saved quality classifier."""
    classifier = QualityClassifier.load(docs.sparkSession, arguments.model)
    return classifier.filter(docs, arguments.threshold)


def _decontaminate(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(arguments.benchmark)
    return drop_contaminated(docs, benchmark, arguments.error_rate)


def _count_tokens(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Count tokens per document, tokenizing only on cache misses."""
    return count_tokens(docs, arguments.tokenizer, arguments.cache)


def _tokenize(docs: DataFrame, arguments: Namespace) -> None:
    """Write the corpus as one compressed stream of token ids."""
    write_token_files(docs, arguments.output, arguments.tokenizer, arguments.end_id)


def _pack(docs: DataFrame, arguments: Namespace) -> DataFrame:
    """Pack the documents into training sequences and steps."""
    packing_args = (arguments.tiers, arguments.devices)
    return pack_documents(docs, arguments.tokenizer, arguments.end_id, *packing_args)
