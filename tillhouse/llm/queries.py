"""Queries that run each operator with production settings on a folder of input tables.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``.
Results contain digests instead of texts and token ids. Tokenizers are read from ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_benchmark_items
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.packing import pack_documents, explode_sequence_pieces
from tillhouse.llm.quality import QualityClassifier
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.sources.folders import create_scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3

# Independent DuckDB reference implementations of exact_dedup and substring_dedup.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS content
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT doc_id, word, place,
         content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeated
  FROM windows
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
  FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows also found in a document with a smaller id, and summarize each row."""
    deduplicated = remove_repeated_windows(
        read_table(spark, folder, "documents"), window=13
    )
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, folder, "documents"), carry=[digest])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing up to one edit per ten characters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("min_distance"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to files, read them back and return a summary row per document."""
    path = create_scratch_folder(spark, "token-files").path
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, path, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = fit_quality_classifier(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting with an empty cache."""
    docs = read_table(spark, folder, "documents")
    cache = create_scratch_folder(spark, "token-cache")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER), cache.path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that also start earlier in the corpus, and summarize each row."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 512, 1,024 or 2,048 tokens."""
    return packing_report(read_table(spark, folder, "documents"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train on ``labels.quality`` with a 20% holdout, using ``n_chars`` as metadata if present."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityClassifier.fit(
        docs, train_labels, ["n_chars"] if "n_chars" in docs.columns else []
    )


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per piece, with a token id checksum."""
    sequences = pack_documents(docs, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
        "device",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
