"""Feature extraction for the quality classifier: hashed words, text structure and metadata."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    Words,
    sizes_to_offsets,
    flatten_bytes,
    find_run_offsets,
)
from tillhouse.llm.factorization import SparseRows

_WORD_FEATURES = 1 << 16
_STRUCTURE_FEATURES = 1 << 8
_METADATA_FEATURES = 1 << 12
N_FEATURES = _WORD_FEATURES + _STRUCTURE_FEATURES + _METADATA_FEATURES

# Each statistic is interpolated between its two nearest knots to allow for nonlinear effects.
_N_KNOTS = 8
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
)
_BYTE_CLASS_LOOKUP = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)]
)


def extract_features(texts: pa.Array, metadata_hashes: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector for each document from its text and metadata hashes.

    Word features use relative term frequency, so long and short texts have the same total weight.
    """
    words = Words.of(texts)
    vocabulary = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary)
    )
    doc_indices, features, counts = _count_pairs(
        words.owners, hashes[words.codes] % _WORD_FEATURES
    )
    term_freqs = counts / np.diff(words.bounds)[doc_indices]
    entries = [(doc_indices, features, term_freqs)]

    max_term_freq = np.zeros(len(texts))
    np.maximum.at(max_term_freq, doc_indices, term_freqs)
    all_doc_indices = np.arange(len(texts))
    for stat_index, statistic in enumerate(
        [np.sqrt(max_term_freq), *_compute_structure_features(texts, words)]
    ):
        fraction, knot = np.modf(np.clip(statistic, 0, 1 - 1e-9) * (_N_KNOTS - 1))
        feature = _WORD_FEATURES + stat_index * _N_KNOTS + knot.astype(np.int64)
        entries += [
            (all_doc_indices, feature, 1 - fraction),
            (all_doc_indices, feature + 1, fraction),
        ]

    metadata_features = (
        N_FEATURES - 1 - metadata_hashes.flatten().to_numpy() % _METADATA_FEATURES
    )
    metadata_doc_indices = np.repeat(
        all_doc_indices, metadata_hashes.value_lengths().to_numpy()
    )
    entries.append(
        (metadata_doc_indices, metadata_features, np.ones(len(metadata_features)))
    )

    doc_indices, features, values = map(np.concatenate, zip(*entries))
    order = np.argsort(doc_indices, stable=True)
    offsets = sizes_to_offsets(np.bincount(doc_indices))
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _compute_structure_features(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute byte class, length and repetition statistics per text, scaled to roughly [0, 1]."""
    data, offsets = flatten_bytes(texts)
    histograms = np.array(
        [
            np.bincount(doc_bytes, minlength=256)
            for doc_bytes in np.split(data, offsets[1:-1])
        ]
    )
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    doc_indices = words.owners
    bigrams = (
        words.codes[:-1].astype(np.int64) * len(words.vocabulary) + words.codes[1:]
    )
    same_doc = doc_indices[:-1] == doc_indices[1:]
    return [
        *np.sqrt(histograms @ _BYTE_CLASS_LOOKUP / np.maximum(n_bytes, 1)[:, None]).T,
        np.log2(1 + n_words) / 14,
        np.log2(1 + n_bytes / np.maximum(n_words, 1)) / 5,
        np.log2(1 + n_words / np.maximum(n_lines, 1)) / 10,
        _compute_repetition_ratio(doc_indices, words.codes, len(texts)),
        _compute_repetition_ratio(
            doc_indices[1:][same_doc], bigrams[same_doc], len(texts)
        ),
        _compute_repetition_ratio(lines.owners, lines.codes, len(texts)),
    ]


def _count_pairs(
    doc_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, item) pairs and their counts."""
    stride = int(items.max(initial=0)) + 1
    pair_keys = np.sort(doc_indices * stride + items)
    offsets = find_run_offsets(pair_keys)
    return *np.divmod(pair_keys[offsets[:-1]], stride), np.diff(offsets)


def _compute_repetition_ratio(
    doc_indices: np.ndarray, items: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return the fraction of each document's items that duplicate an earlier item in it."""
    totals = np.bincount(doc_indices, minlength=n_docs)
    distinct_counts = np.bincount(_count_pairs(doc_indices, items)[0], minlength=n_docs)
    return (totals - distinct_counts) / np.maximum(totals, 1)
