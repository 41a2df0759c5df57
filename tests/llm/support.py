"""Small test corpora and helpers. All text is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    key row shard n_bytes digest salt block count rank part ids length start tags label component
    fingerprint first kept keep_id group_size n_tokens matches score host group groups tiebreak
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate random words of two to four syllables. Deterministic for a given seed."""
    syllables = "ba de fi go hu ka lé mi no pü ra se ti vo".split()

    def build_word(word_id: int) -> str:
        digits = np.base_repr(word_id + len(syllables), len(syllables))
        return "".join(syllables[int(digit, len(syllables))] for digit in digits)

    random = Random(seed)
    return " ".join(build_word(random.randrange(vocabulary)) for _ in range(num_words))


def generate_typical_rows() -> list[tuple[int, str]]:
    """Generate unordered documents with exact and near duplicates, shared passages and repetition."""
    passage = generate_text(1, 60)
    texts = [generate_text(seed, 20 + 7 * seed) for seed in range(2, 30)]
    texts += [
        f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, 15)}"
        for seed in range(40, 60)
    ]
    texts += [
        texts[20],
        texts[20],
        texts[25].replace(" ", "\n", 5),
        texts[27] + " more",
    ]
    texts += [
        passage[:150],
        passage[90:],
        f"{generate_text(70, 25)}\n" * 4,
        "ha " * 300,
        "ha " * 20,
    ]
    ids = Random(0).sample(range(1000), len(texts))
    return list(zip(ids, texts))


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Generate nulls, blanks, special characters, very long texts, and duplicate ids and rows."""
    long_text = generate_text(80, 70_000)
    return [
        (2001, None),
        (2002, ""),
        (2003, " \t\r\n\x0b\x0c "),
        (2004, "x"),
        (2005, "Ünï İ ΟΔΟΣ é ́a 好 好 🙂 \x00 \x1c <|endoftext|> <s> it's"),
        (2006, long_text),
        (2007, long_text + " but the end differs"),
        (-5, generate_text(81, 40)),
        (2**62, generate_text(81, 40)),
        (None, generate_text(81, 40)),
        (None, generate_text(82, 40)),
        (None, None),
        (2008, generate_text(83, 40)),
        (2008, generate_text(83, 40)),
        (2008, generate_text(84, 40)),
    ]


CORPORA = {
    "ordinary": generate_typical_rows(),
    "odd": generate_edge_case_rows(),
    "blank": [(1, None)],
    "empty": [],
}


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, a null column and the conflicting columns."""
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string, n_chars long", rows)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column missing from ``df``, using the column name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_documents_equal(
    result_df: DataFrame, docs: DataFrame, expected_rows: Iterable[tuple]
) -> None:
    """Assert that ``result_df`` has exactly the expected rows, with all ``docs`` columns intact."""
    assert result_df.dtypes == docs.dtypes
    assert collect_multiset(result_df) == Counter(
        (*row, None, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def decode_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()
