"""Batch text encoding with publicly available tokenizers.

A tokenizer is identified by its file path, which must be readable on every node: a ``.model``
file for SentencePiece, or otherwise a JSON file for the ``tokenizers`` library. No BOS, EOS or
other special tokens are added, and truncation and padding are disabled.
"""

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tillhouse.llm.arrays import Words, to_list_array, sizes_to_offsets

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Per-worker memory budget for caching the token ids of words.
_MEMORY_BYTES = 64 << 20
_WORD_BATCH_SIZE = 128
_ASCII_SPACE = re.compile(r"\s", re.ASCII)
# Tokenizers that preserve whitespace or merge across it encode this differently word by word.
_PROBE_TEXT = " It's  one of the\tcafés,\r\nin New York . . . 1 2 \x0b\x0c好 好\n"


class TokenizerFile(NamedTuple):
    """A tokenizer's file path, and a digest of the file contents and library version."""

    path: str
    version: str

    @classmethod
    def at(cls, path: str | os.PathLike) -> "TokenizerFile":
        """Create an instance from ``path``, computing its version digest."""
        library = sentencepiece if Path(path).suffix == ".model" else tokenizers
        digest = hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode())
        digest.update(Path(path).read_bytes())
        return cls(os.path.abspath(path), digest.hexdigest())

    def encode(self, texts: pa.Array, end_id: int | None = None) -> EncodedBatch:
        """Return concatenated token ids and offsets, appending ``end_id`` to each text if given."""
        token_ids, offsets = _load_encoder(self)(texts)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class WordEncoder:
    """Encoder that caches token ids per word, for tokenizers that encode words independently."""

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, memory_bytes: int = _MEMORY_BYTES
    ) -> None:
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._known = self._encode(pa.array([], pa.string()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        # Arrow would otherwise retain memory from earlier batches on top of the word cache.
        pa.default_memory_pool().release_unused()
        words = Words.of(texts)
        ids_per_word = self._look_up(words.vocabulary).take(words.codes)
        offsets = ids_per_word.offsets.to_numpy()[words.bounds].astype(np.int64)
        return ids_per_word.values.to_numpy(), offsets

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = (
            pc.index_in(self._known["word"], vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = vocab_indices >= 0
        miss_indices = np.delete(np.arange(len(vocabulary)), vocab_indices[is_hit])
        new_entries = self._encode(vocabulary.take(miss_indices))
        id_lists = pa.concat_arrays(
            [*self._known["ids"].filter(is_hit).chunks, *new_entries["ids"].chunks]
        )
        self._remember(new_entries, is_hit)
        return id_lists.take(
            np.argsort(np.concatenate([vocab_indices[is_hit], miss_indices]))
        )

    def _remember(self, new_entries: pa.Table, is_hit: np.ndarray) -> None:
        """Cache new words. If over budget, evict those at or below the median hit count."""
        self._uses = np.pad(self._uses + is_hit, (0, len(new_entries)))
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > self._memory_bytes:
            is_frequent = self._uses > np.median(self._uses)
            self._known = self._known.filter(is_frequent).combine_chunks()
            self._uses = self._uses[is_frequent] // 2

    def _encode(self, words: pa.Array) -> pa.Table:
        token_ids = [np.zeros(0, np.uint32)]
        sizes = [np.zeros(0, np.int64)]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        id_lists = to_list_array(
            pa.array(np.concatenate(token_ids)), sizes_to_offsets(np.concatenate(sizes))
        )
        return pa.table({"word": words, "ids": id_lists})


@lru_cache(maxsize=2)
def _load_encoder(file: TokenizerFile) -> Callable[[pa.Array], EncodedBatch]:
    """Load a tokenizer and return its batch encoder, cached per worker."""
    if file.path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=file.path)
        return lambda texts: _flatten(
            [model.encode(text) for text in texts.to_pylist()]
        )

    tokenizer = tokenizers.Tokenizer.from_file(file.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    word_encoder = WordEncoder(tokenizer)
    has_whitespace_tokens = any(
        _ASCII_SPACE.search(token) for token in tokenizer.get_vocab()
    )
    if not has_whitespace_tokens and word_encoder(pa.array([_PROBE_TEXT]))[
        0
    ].tolist() == encode_text(_PROBE_TEXT):
        return word_encoder
    return lambda texts: _flatten([encode_text(text) for text in texts.to_pylist()])


def _flatten(id_lists: Sequence[list[int]]) -> EncodedBatch:
    offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets
