"""Document quality classifier: a factorization machine over hashed words, structure and metadata.

The model is trained on a bounded sample of labeled documents. It has a fixed size of 2.5 MB and
is broadcast to the executors, so scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm import arrays
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.quality_features import N_FEATURES, extract_features
from tillhouse.llm.runtime import prepare_session
from tillhouse.operators.grouping import top_per_group
from tillhouse.sources.folders import materialize

_EXAMPLE_SCHEMA = "doc_id long, label double, features array<int>, values array<float>"
_MODEL_SCHEMA = "bias double, parameters binary, metadata array<string>"


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their full text and the ``metadata`` columns.

    Null text is treated as empty, and null metadata is a separate category. Rows are scored
    independently, so ids may be null or duplicated, and identical rows get the same score. Empty
    input produces empty output.
    """

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata_cols: Sequence[str] = (),
        max_training_rows: int = 10_000,
        rank: int = 8,
    ) -> "QualityClassifier":
        """Train on ``labels``, which has a ``doc_id`` and a ``label`` of 1 (high quality) or 0.

        Samples at most ``max_training_rows`` labeled documents by id hash. Null labels and labels
        with no matching document are ignored, and multiple labels for one id are averaged.
        Documents are deduplicated by id. With no labels, the model scores every document 0.5.
        """
        prepare_session(docs.sparkSession)
        avg_labels = labels.groupBy("doc_id").agg(
            F.avg(F.col("label").cast("double")).alias("label")
        )
        valid_labels = avg_labels.dropna().join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        inputs = docs.select(
            "doc_id", text_or_empty().alias("text"), _hash_metadata(docs, metadata_cols)
        )
        labeled_docs = inputs.join(
            F.broadcast(materialize(sample, "training-labels")), "doc_id"
        )
        examples = top_per_group(labeled_docs, ["doc_id"], ["text", "tags"], 1)
        table = (
            examples.mapInArrow(_featurize_examples, _EXAMPLE_SCHEMA)
            .toArrow()
            .sort_by("doc_id")
        )
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        offsets = arrays.sizes_to_offsets(features.value_lengths().to_numpy())
        rows = SparseRows(
            features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
        )
        model = FactorizationMachine.fit(
            rows, table["label"].to_numpy(), N_FEATURES, rank
        )
        return cls(model, tuple(metadata_cols))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, which holds the predicted probability of label 1."""
        return docs.withColumn("score", self._probability(docs))

    def filter(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to ``path``, which must not already exist."""
        row = (
            self.machine.bias,
            self.machine.parameters.tobytes(),
            list(self.metadata),
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a model written by :meth:`save`."""
        bias, parameters, metadata_cols = spark.read.parquet(path).first()
        parameters = np.frombuffer(parameters, np.float32).reshape(-1, N_FEATURES)
        return cls(FactorizationMachine(bias, parameters), tuple(metadata_cols))

    def _probability(self, docs: DataFrame) -> Column:
        broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(
            self.machine
        )

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in arrays.slice_texts_by_bytes(texts):
                scores[chunk] = broadcast_model.value.predict(
                    extract_features(texts[chunk], metadata_hashes[chunk])
                )
            return pa.array(scores)

        return predict_probability(text_or_empty(), _hash_metadata(docs, self.metadata))


def _hash_metadata(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return an array with one hash per metadata column, binning numeric values on a log scale."""

    def hash_column(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.xxhash64(F.lit(name), value)

    return F.array(*map(hash_column, metadata_cols)).cast("array<long>").alias("tags")


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches):
        rows = extract_features(batch["text"], batch["tags"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "features": arrays.to_list_array(pa.array(rows.features), rows.bounds),
                "values": arrays.to_list_array(pa.array(rows.values), rows.bounds),
            }
        )
