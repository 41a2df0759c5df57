"""Benchmark decontamination using approximate substring matching.

An item that allows ``k`` edits is split into ``k + 1`` segments. By the pigeonhole principle, at
least one segment matches exactly, and an Aho-Corasick automaton finds all such hits in one pass.
Each hit is verified with Myers' bit-parallel edit distance on two segments, then four, and so on up
to the whole item (Navarro and Baeza-Yates, 1999), which rejects false positives early.
Repetitive text can produce a hit at every character, so once verifying an item's hits has cost as
much as a full scan of the text, the matcher falls back to one full scan and skips further hits.

The benchmark is broadcast in size-bounded blocks. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.runtime import prepare_session
from tillhouse.operators.ordering import with_exclusive_prefix_sum
from tillhouse.sources.folders import IterationCheckpointer

ERROR_RATE = 0.1
BLOCK_CHARS = 2_000_000

_MATCHES_TYPE = "array<struct<item_id: long, distance: long>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int64()})
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and edit ``distance`` of each matching item.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Both sides are lowercased and
    their whitespace is collapsed. An item matches if a substring of the document is within
    ``floor(error_rate * len(item))`` edits of it. The corpus is scanned once per ``block_chars``
    characters of the benchmark.

    Null or blank texts and items never match, and long ones are not truncated. Rows are matched
    independently of their ids, and duplicate items are reported once. An existing ``matches``
    column is replaced; other columns are preserved. An empty benchmark yields empty arrays, and an
    empty corpus yields an empty result.
    """
    matches_df = _match_documents(docs, benchmark, error_rate, block_chars)
    input_cols = (
        F.col("row")[name].alias(name) for name in docs.drop("matches").columns
    )
    return matches_df.select(
        *input_cols, F.sort_array(F.array_distinct("matches")).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows with no :func:`find_benchmark_items` match, preserving all columns."""
    matches_df = _match_documents(docs, benchmark, error_rate, block_chars)
    return matches_df.filter(F.size("matches") == 0).select("row.*")


class BenchmarkMatcher:
    """Approximate substring matcher for one block of benchmark items."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], error_rate: float
    ) -> None:
        self._items: list[tuple[int | None, str, list[int]]] = []
        index = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            if item := _normalise(text):
                n_segments = int(len(item) * error_rate) + 1
                offsets = [len(item) * i // n_segments for i in range(n_segments + 1)]
                for i in range(n_segments):
                    index[item[offsets[i] : offsets[i + 1]]][len(self._items)].append(i)
                self._items.append((item_id, item, offsets))
        self._automaton = ahocorasick.Automaton()
        for segment_text, postings in index.items():
            self._automaton.add_word(segment_text, tuple(postings.items()))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """Return the id and minimum edit distance of each item within its edit limit."""
        text, verifiers = _normalise(text), {}
        for end, postings in self._automaton.iter(text) if self._items else ():
            for item_idx, segments in postings:
                if item_idx not in verifiers:
                    verifiers[item_idx] = _MatchVerifier(text, *self._items[item_idx])
                verifiers[item_idx].add_hits(end + 1, segments)
        return [(v.item_id, v.best) for v in verifiers.values() if v.is_match()]


class _MatchVerifier:
    """Verifies one item's hits in one text, tracking the minimum edit distance in ``best``."""

    def __init__(
        self, text: str, item_id: int | None, item: str, offsets: list[int]
    ) -> None:
        self.item_id = item_id
        self._text = text
        self._item = item
        self._cuts = offsets
        self.best = self._pieces = len(offsets) - 1
        self._tried: set[tuple[int, int, int]] = set()
        self._compared_chars, self._is_settled = 0, False

    def is_match(self) -> bool:
        return self.best < self._pieces

    def add_hits(self, end: int, segments: list[int]) -> None:
        """Verify the hits for ``segments`` ending at offset ``end`` in the text."""
        for segment in segments:
            if self._is_settled or not self.best:
                return
            if self._compared_chars > len(self._text):
                self.best, self._is_settled = (
                    substring_distance(self._item, self._text),
                    True,
                )
            else:
                self._widen(end - self._cuts[segment + 1], segment)

    def _widen(self, origin: int, segment: int) -> None:
        """Double the window around a hit while it needs fewer edits than it has segments."""
        distance = 0
        for level in range(1, (self._pieces - 1).bit_length() + 1):
            first = segment >> level << level
            if (origin, level, first) in self._tried:
                return
            self._tried.add((origin, level, first))
            last = min(first + (1 << level), self._pieces)
            max_edits = last - first - 1
            start = self._cuts[first]
            stop = self._cuts[last]
            window = self._text[
                max(0, origin + start - max_edits) : origin + stop + max_edits
            ]
            self._compared_chars += len(window)
            distance = substring_distance(self._item[start:stop], window)
            if distance > max_edits:
                return
        self.best = min(self.best, distance)


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999).

    Each column of the edit distance matrix is encoded as bitmasks of its positive and negative
    vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal equivalents, and ``d0``
    marks zero diagonal deltas.
    """
    if pattern in text:
        return 0
    occurrence_masks = _build_occurrence_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        eq = occurrence_masks.get(character, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), d0 & vp
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
    return min_distance


@lru_cache(maxsize=1 << 14)
def _build_occurrence_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def _normalise(text: str) -> str:
    return " ".join(text.lower().split())


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``matches`` from all benchmark blocks."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    prepare_session(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = with_exclusive_prefix_sum(
        items, ["item_id", "text"], F.length("text") + 1, "before"
    )
    items = items.withColumn("block", F.floor(F.col("before") / block_chars))
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    checkpointer = IterationCheckpointer("searched-documents")
    for iteration, (block,) in enumerate(items.select("block").distinct().collect()):
        if iteration:
            df = checkpointer.store(df)
        block_matches = _build_matches_column(
            items.filter(F.col("block") == block), error_rate
        )
        df = df.withColumn("matches", F.concat("matches", block_matches))
    return df


def _build_matches_column(block_df: DataFrame, error_rate: float) -> Column:
    # The collect is bounded: excluding its last item, a block is shorter than ``block_chars``.
    items = [(item.item_id, item.text) for item in block_df.collect()]
    broadcast_items = block_df.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(_MATCHES_TYPE)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(broadcast_items.value, error_rate)
        for texts in batches:
            yield pa.array(
                [matcher.find(text.as_py() or "") for text in texts],
                _ARROW_MATCHES_TYPE,
            )

    # Mark the UDF nondeterministic so the optimizer does not run it for both filter and projection.
    return find_matches.asNondeterministic()(F.col("row.text").cast("string"))
