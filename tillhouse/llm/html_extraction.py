"""Extract the main text of web pages using per-site wrapper induction.

The shapes of a host's pages (their DOM trees without text) are incrementally aligned to a template
using simple tree matching (Yang, 1991). Text that repeats across pages in the same template slot is
boilerplate. Text that varies is content, and the container with the most content is the article.
Ads and comments also vary; they are excluded because they fall outside that container or because
their markup identifies them as boilerplate.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.html_trees import (
    CONTAINER_TAGS,
    LABEL_TAGS,
    TextBlock,
    Node,
    parse_page,
)
from tillhouse.llm.runtime import prepare_session, short_lived_shuffles
from tillhouse.operators.grouping import salted_left_join
from tillhouse.sources.folders import materialize

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# A shape is split across tasks only if it has more than 1 / _MAX_SPLIT_SHAPES of all pages,
# which bounds the size of the broadcast table of split shapes.
_MAX_SPLIT_SHAPES = 100_000
_ROWS_PER_BATCH = 128

_SHAPE = ["host", "shape"]
_PART = ["host", "shape", "part"]
_SLOT = ["host", "slot"]
# Array columns have one entry per tree node, in preorder.
_PARSED_SCHEMA = """
    page_id bigint, url string, host bigint, tree binary, digest binary, wording binary,
    shape binary, outline string, paths array<bigint>,
    nodes array<struct<copies: bigint, chars: bigint, link_chars: bigint,
        texts: array<struct<text: bigint, prose: bigint>>>>"""
_ALIGNED_SCHEMA = """
    host bigint, shape binary, parts bigint,
    slots array<struct<slot: bigint, is_list: boolean, least_pages: int, least_share: double,
        credited: array<bigint>>>"""
_RESULT_SCHEMA = "page_id bigint, url string, text string"

# Minimum (count, fraction) of a slot's pages that must contain a text for it to be constant.
# The thresholds are stricter inside an <article> element.
_CONSTANT = (2, 0.6)
_CONSTANT_IN_ARTICLE = (4, 0.9)
_SCORE_WEIGHTS = (1.0, 0.5)
_ARTICLE_BONUS = 4
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 64) -> DataFrame:
    """Map each (``page_id``, ``url``, ``html``) row to (``page_id``, ``url``, article ``text``).

    Text blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. Each host, regardless of size, has one wrapper induced from all its pages,
    and its output matches :func:`extract_site_texts`. The wrapper is replicated once per roughly
    ``pages_per_wrapper`` pages, which spreads a large host across tasks without changing the output.

    Null, empty and textless pages yield an empty string; long or malformed pages are parsed in full.
    Pages without a host are aligned as one group. A host's only page is extracted from its markup
    alone. Duplicate pages all get their text but count once when detecting constant text. IDs may be
    null or duplicated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = prepare_session(pages.sparkSession)
    url = F.col("url").cast("string")
    input_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.xxhash64(
            F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
        ).alias("host"),
    )
    with short_lived_shuffles(spark):
        parsed_df = _map_rows(input_df, _parse_pages, _PARSED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
        parsed_df = materialize(parsed_df, "pages")
        part_size = max(pages_per_wrapper, parsed_df.count() // _MAX_SPLIT_SHAPES)
        shapes = materialize(_build_aligned_shapes(parsed_df, part_size), "alignments")
        split_shapes_df = F.broadcast(
            shapes.where("parts > 1").select(*_SHAPE, "parts")
        )
        salt = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
        salted_df = parsed_df.join(split_shapes_df, _SHAPE, "left").withColumn(
            "part", salt
        )
        wrappers_df = materialize(
            _build_wrappers(shapes, _aggregate_slot_stats(salted_df, shapes)),
            "wrappers",
        )
    joined_df = salted_df.join(_replicate_per_part(wrappers_df, "wrapper"), _PART)
    return _map_rows(
        joined_df.select("page_id", "url", "tree", "wrapper"),
        _extract_pages,
        _RESULT_SCHEMA,
    )


def extract_site_texts(pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from one site's pages in memory and return the main text of each page."""
    template = Slot("div", "page")
    trees = list(map(parse_page, pages))
    shapes = [
        (-len(_flatten_tree(tree)), _digest(_build_tree_skeleton(tree)))
        for tree in trees
    ]
    tree_by_shape = dict(zip(shapes, trees))
    slots_by_shape = {
        shape: template.align(tree_by_shape[shape]) for shape in sorted(tree_by_shape)
    }
    alignments = [
        list(zip(slots_by_shape[shape], _flatten_tree(tree)))
        for shape, tree in zip(shapes, trees)
    ]
    sorted_pages = sorted(zip(trees, alignments), key=lambda page: _digest(page[0]))
    deduplicated = {
        _hash_page_text(tree): alignment for tree, alignment in sorted_pages
    }
    observations = [pair for alignment in deduplicated.values() for pair in alignment]
    for slot, node in observations:
        slot.observe(node)
    for slot in {slot for slot, _ in observations}:
        slot.settle()
    for slot, node in observations:
        slot.weigh(node)
    return [_extract_article(alignment) for alignment in alignments]


def _build_aligned_shapes(parsed_df: DataFrame, part_size: int) -> DataFrame:
    """Return one row per host and shape, with its ``slots`` and salt bucket count (``parts``)."""
    shapes = parsed_df.groupBy(*_SHAPE).agg(
        F.ceil(F.count("*") / part_size).alias("parts"),
        *(F.first(name).alias(name) for name in ("outline", "paths")),
    )
    shapes = materialize(shapes, "shapes")
    unshared_paths_df = (
        shapes.select(*_SHAPE, F.explode(F.array_distinct("paths")).alias("path"))
        .groupBy("host", "path")
        .agg(F.count("*").alias("shapes"), F.first("shape").alias("shape"))
        .where("shapes = 1")
        .groupBy(*_SHAPE)
        .agg(F.collect_list("path").alias("unshared"))
    )
    sorted_df = (
        shapes.join(unshared_paths_df, _SHAPE, "left")
        .repartition("host")
        .sortWithinPartitions("host", F.size("paths").desc(), "shape")
    )
    return _map_rows(sorted_df, _align_to_template, _ALIGNED_SCHEMA)


def _aggregate_slot_stats(salted_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute the ``Slot.observe``, ``settle`` and ``weigh`` stats over each host's distinct pages."""
    observations_df = (
        salted_df.groupBy("host", "wording")
        .agg(F.max_by(F.struct("shape", "part", "nodes"), "digest").alias("witness"))
        .select("host", "witness.*")
        .join(_replicate_per_part(shapes, "slots"), _PART)
        .select("host", F.inline(F.arrays_zip("slots", "nodes")))
        .select("host", "slots.*", "nodes.*")
    )
    observations_df = materialize(observations_df, "sightings")
    slots_df = observations_df.groupBy(*_SLOT, "is_list", "credited").agg(
        F.count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("copies", "chars", "link_chars")),
        (F.min(F.array_min("texts.text")) < F.max(F.array_max("texts.text"))).alias(
            "texts_differ"
        ),
        F.greatest(F.max("least_pages"), F.max("least_share") * F.count("*")).alias(
            "needed"
        ),
    )
    slots_df = materialize(slots_df, "slots")
    slot_stats_df = slots_df.join(
        _find_constant_texts(observations_df, slots_df), _SLOT, "left"
    )
    is_menu = F.col("is_list") & (
        F.col("link_chars") > _MENU_LINK_DENSITY * F.col("chars")
    )
    content_chars = (
        F.col("chars") - F.col("link_chars") - F.coalesce("constant_prose", F.lit(0))
    )
    scores_df = (
        slot_stats_df.where(~is_menu)
        .select(
            "host",
            content_chars.alias("prose"),
            F.posexplode("credited").alias("step", "slot"),
        )
        .groupBy(*_SLOT)
        .agg(
            F.sum(F.col("prose") * F.get(F.lit(list(_SCORE_WEIGHTS)), "step")).alias(
                "credit"
            )
        )
    )
    return slot_stats_df.join(scores_df, _SLOT, "left")


def _find_constant_texts(observations_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return each slot's ``constant`` text hashes and their total non-link character count."""
    repeated_df = (
        observations_df.select(*_SLOT, "least_pages", F.inline("texts"))
        .groupBy(*_SLOT, "least_pages", "text")
        .agg(F.count("*").alias("pages"), F.sum("prose").alias("prose"))
        .where("pages >= least_pages")
    )
    return (
        salted_left_join(
            materialize(repeated_df, "repeats"),
            slots_df.select(*_SLOT, "needed"),
            _SLOT,
            "text",
        )
        .where("pages >= needed")
        .groupBy(*_SLOT)
        .agg(
            F.collect_list("text").alias("constant"),
            F.sum("prose").alias("constant_prose"),
        )
    )


def _build_wrappers(shapes: DataFrame, slot_stats_df: DataFrame) -> DataFrame:
    """Serialize the host-level stats of each shape's slots into a JSON ``wrapper`` column."""
    stats = F.struct(
        "pages", "copies", "chars", "link_chars", "texts_differ", "constant", "credit"
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("place", stats.alias("found"))))
    return (
        shapes.select(
            *_SHAPE, "parts", F.posexplode("slots.slot").alias("place", "slot")
        )
        .join(slot_stats_df, _SLOT, "left")
        .groupBy(*_SHAPE, "parts")
        .agg(
            F.to_json(sorted_stats["found"], {"ignoreNullFields": "true"}).alias(
                "wrapper"
            )
        )
    )


def _replicate_per_part(shapes: DataFrame, column: str) -> DataFrame:
    """Replicate ``column`` once for each salt bucket (``part``) of a shape.

    The merge hint prevents a broadcast, since Spark would estimate the size before replication.
    """
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return shapes.select(*_SHAPE, column, salt.alias("part")).hint("merge")


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``transform`` to the rows of each partition. ``columns`` is the output schema in DDL."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _parse_pages(pages: Iterator[dict]) -> Iterator[dict]:
    """Replace each page's HTML with its compressed tree, shape and per-node stats."""
    for page in pages:
        tree = parse_page(page.pop("html"))
        tree_json = _to_json_bytes(tree)
        skeleton_json = _to_json_bytes(_build_tree_skeleton(tree))
        yield page | {
            "tree": zlib.compress(tree_json),
            "digest": xxhash.xxh3_128_digest(tree_json),
            "wording": _hash_page_text(tree),
            "shape": xxhash.xxh3_128_digest(skeleton_json),
            "outline": skeleton_json.decode(),
            "paths": list(_hash_node_paths(tree)),
            "nodes": list(map(_compute_node_stats, _flatten_tree(tree))),
        }


def _align_to_template(shapes: Iterator[dict]) -> Iterator[dict]:
    """Align each host's shapes to a single template and assign slot IDs."""
    for _, host_shapes in groupby(shapes, itemgetter("host")):
        template, slot_ids = Slot("div", "page"), count(1)
        for shape in host_shapes:
            slots = template.align(_deserialize_tree(*json.loads(shape["outline"])))
            unshared_paths = set(shape["unshared"] or ())
            for slot, path in zip(slots, shape["paths"]):
                slot.number = slot.number or next(slot_ids)
                # No other shape can match this slot, so prune it to keep the template small.
                if slot.ancestors and path in unshared_paths:
                    slot.ancestors[-1].children.remove(slot)
            slot_records = [
                (
                    slot.number,
                    slot.is_list,
                    *slot.evidence,
                    [container.number for container in slot.credited],
                )
                for slot in slots
            ]
            yield shape | {"slots": slot_records}


def _extract_pages(pages: Iterator[dict]) -> Iterator[dict]:
    """Extract each page's main text using the slot stats in its wrapper."""
    for page in pages:
        tree = _deserialize_tree(*json.loads(zlib.decompress(page.pop("tree"))))
        alignment = list(Slot("div", "page").absorb(tree, _NO_MATCH))
        for (slot, _), stats in zip(
            alignment, json.loads(page.pop("wrapper")), strict=True
        ):
            vars(slot).update(stats, constant=frozenset(stats.get("constant", ())))
        yield page | {"text": _extract_article(alignment)}


def _flatten_tree(tree: Node) -> list[Node]:
    return [tree, *(node for child in tree.children for node in _flatten_tree(child))]


def _build_tree_skeleton(tree: Node) -> Node:
    """Strip text and copy counts from a tree, leaving only what tree matching uses."""
    return Node(
        tree.tag,
        tree.name,
        1,
        [],
        [_build_tree_skeleton(child) for child in tree.children],
    )


def _hash_node_paths(tree: Node, parent_hash: int = 0) -> Iterator[int]:
    """Yield a hash of the tags and names on the path from the root to each node."""
    path_hash = _hash(f"{parent_hash} {tree.tag} {tree.name}")
    yield path_hash
    for child in tree.children:
        yield from _hash_node_paths(child, path_hash)


def _hash_page_text(tree: Node) -> bytes:
    """Return a digest of the page's text, used as its deduplication key."""
    return _digest(
        [block.text for node in _flatten_tree(tree) for block in node.blocks]
    )


def _compute_node_stats(node: Node) -> tuple:
    """Return (copy count, total chars, link chars, non-link chars per text hash) for a node."""
    non_link_chars = Counter()
    for block in node.blocks:
        non_link_chars[_hash(block.text)] += len(block.text) - block.link_chars
    link_chars = sum(block.link_chars for block in node.blocks)
    return (
        node.copies,
        non_link_chars.total() + link_chars,
        link_chars,
        list(non_link_chars.items()),
    )


def _deserialize_tree(
    tag: str, name: str, copies: int, blocks: list, children: list
) -> Node:
    """Rebuild a tree from its JSON-decoded nested lists."""
    child_nodes = [_deserialize_tree(*child) for child in children]
    return Node(tag, name, copies, [TextBlock(*block) for block in blocks], child_nodes)


def _to_json_bytes(value: Sequence) -> bytes:
    return json.dumps(value, ensure_ascii=False).encode(errors="surrogatepass")


def _digest(value: Sequence) -> bytes:
    return xxhash.xxh3_128_digest(_to_json_bytes(value))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - (1 << 63)


class Matching(NamedTuple):
    """The number of matched nodes and a mapping from child index to (slot, subtree matching)."""

    size: int
    children: dict[int, tuple["Slot", "Matching"]]


_NO_MATCH = Matching(0, {})


def match_trees(slot: "Slot | Node", node: Node) -> Matching:
    """Find the largest node matching that preserves depth and order (simple tree matching)."""
    if slot.tag != node.tag or slot.name != node.name:
        return _NO_MATCH
    # Only children whose (tag, name) appears on both sides can match.
    shared_keys = {(c.tag, c.name) for c in slot.children} & {
        (c.tag, c.name) for c in node.children
    }
    slots = [child for child in slot.children if (child.tag, child.name) in shared_keys]
    child_indices = [
        index
        for index, child in enumerate(node.children)
        if (child.tag, child.name) in shared_keys
    ]
    pair_matchings = [
        [match_trees(child_slot, node.children[index]) for index in child_indices]
        for child_slot in slots
    ]
    dp = [[0] * (len(child_indices) + 1)]
    for matchings in pair_matchings:
        prev_row, row = dp[-1], [0]
        for col, matching in enumerate(matchings):
            row.append(max(row[-1], prev_row[col + 1], prev_row[col] + matching.size))
        dp.append(row)
    children = {}
    i = len(slots)
    j = len(child_indices)
    while i and j:
        if dp[i][j] == dp[i - 1][j]:
            i -= 1
        elif dp[i][j] == dp[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            children[child_indices[j]] = slots[i], pair_matchings[i][j]
    return Matching(dp[-1][-1] + 1, children)


@dataclass(eq=False)
class Slot:
    """A template node, with stats accumulated from the page nodes aligned to it."""

    tag: str
    name: str
    ancestors: tuple["Slot", ...] = ()
    children: list["Slot"] = field(default_factory=list)
    number: int = 0
    pages: int = 0
    copies: int = 0
    texts: Counter[int] = field(default_factory=Counter)
    constant: frozenset[int] = frozenset()
    texts_differ: bool = False
    chars: int = 0
    link_chars: int = 0
    credit: float = 0.0

    def __post_init__(self) -> None:
        path = (*self.ancestors, self)
        self.articles = [slot for slot in path if slot.tag == "article"]
        self.article = next(iter(self.articles), None)
        self.containers = [
            slot for slot in path if slot.tag in CONTAINER_TAGS or slot.tag == "td"
        ]
        self.credited = self.containers[::-1][: len(_SCORE_WEIGHTS)]
        self.is_list = (
            self.tag == "li" or self.tag in CONTAINER_TAGS and self is not self.article
        )
        self.evidence = _CONSTANT_IN_ARTICLE if self.article else _CONSTANT

    def align(self, tree: Node) -> list["Slot"]:
        """Merge ``tree`` into the template and return the slot of each node, in preorder."""
        return [slot for slot, _ in self.absorb(tree, match_trees(self, tree))]

    def absorb(self, node: Node, matching: Matching) -> Iterator[tuple["Slot", Node]]:
        """Yield a (slot, node) pair for every node, inserting new slots for unmatched nodes."""
        yield self, node
        insert_index = 0
        for index, child in enumerate(node.children):
            slot, child_matching = matching.children.get(index, (None, _NO_MATCH))
            if slot is None:
                slot = Slot(child.tag, child.name, (*self.ancestors, self))
                self.children.insert(insert_index, slot)
            insert_index = self.children.index(slot, insert_index) + 1
            yield from slot.absorb(child, child_matching)

    def observe(self, node: Node) -> None:
        """Update this slot's counts with the aligned node from one page."""
        self.pages += 1
        self.copies += node.copies
        self.texts.update({_hash(block.text) for block in node.blocks})
        self.chars += sum(len(block.text) for block in node.blocks)
        self.link_chars += sum(block.link_chars for block in node.blocks)

    def settle(self) -> None:
        """Determine which texts are constant. Call after all pages have been observed."""
        min_pages, min_fraction = self.evidence
        threshold = max(min_pages, min_fraction * self.pages)
        self.constant = frozenset(
            text_hash
            for text_hash, page_count in self.texts.items()
            if page_count >= threshold
        )
        self.texts_differ = len(self.texts) > 1

    def weigh(self, node: Node) -> None:
        """Add the node's non-link content length to its container, and half to the enclosing one."""
        content_chars = sum(
            len(block.text) - block.link_chars for block in self.content(node)
        )
        for container, weight in zip(self.credited, _SCORE_WEIGHTS):
            container.credit += weight * content_chars

    def score(self) -> float:
        """Return the content score averaged over copies, so that many comments count as one."""
        return (
            self.credit / max(self.copies, 1) * (_ARTICLE_BONUS if self.article else 1)
        )

    def content(self, node: Node) -> list[TextBlock]:
        """Return the node's blocks, excluding constant text and link lists."""
        if self.is_list and self.link_chars > _MENU_LINK_DENSITY * self.chars:
            return []
        return [
            block for block in node.blocks if _hash(block.text) not in self.constant
        ]

    def holds(self, other: "Slot") -> bool:
        """Return whether ``other`` is this slot or one of its descendants."""
        return self is other or self in other.ancestors

    def varies(self) -> bool:
        """Return whether this slot appears on multiple pages and has multiple distinct texts."""
        return self.pages > 1 and self.texts_differ

    def is_in_record(self) -> bool:
        """Return whether this slot's container repeats within a page, like a comment or teaser."""
        return self.containers[-1].copies > self.containers[-1].pages


def _extract_article(alignment: list[tuple[Slot, Node]]) -> str:
    """Return the text of the highest-scoring container, plus any article parts outside it."""
    node_by_slot = dict(alignment)
    content = {
        slot: blocks for slot, node in alignment if (blocks := slot.content(node))
    }
    best_slot = max(node_by_slot, key=Slot.score)
    body = best_slot.article or best_slot
    selected_slots = {
        slot
        for slot in node_by_slot
        if body.holds(slot) or _is_in_sibling_section(slot, body)
    }
    # Treat nested articles as comments if the outer article has its own body text.
    non_comment_slots = {
        slot
        for slot in selected_slots
        if len(slot.articles) < 2 or slot.articles[-1].holds(best_slot)
    }
    if any(
        slot in content and slot.tag not in LABEL_TAGS for slot in non_comment_slots
    ):
        selected_slots = non_comment_slots
    selected_blocks = {
        block for slot in selected_slots for block in content.get(slot, ())
    }
    if body.ancestors and all(slot.tag != "h1" for slot in selected_slots):
        selected_blocks.update(
            _find_headline_and_lead(body, content, min(selected_blocks, default=None))
        )
    return "\n".join(
        _add_headings(
            selected_blocks, {slot: node_by_slot[slot] for slot in selected_slots}
        )
    )


def _is_in_sibling_section(slot: Slot, body: Slot) -> bool:
    """Return whether ``body`` is a section and ``slot`` is in a non-repeating sibling section."""
    container = slot.containers[-1]
    are_sections = container.tag == body.tag == "section"
    return (
        are_sections
        and container.ancestors == body.ancestors
        and not slot.is_in_record()
    )


def _find_headline_and_lead(
    body: Slot, content: dict[Slot, list[TextBlock]], body_start: TextBlock | None
) -> list[TextBlock]:
    """Return the headline nearest to ``body`` and the lead text between it and ``body_start``.

    Lead text, and any headline outside the body's parent, is included only if it varies across pages.
    """
    parent = body.ancestors[-1]
    h1_slots = (slot for slot in content if slot.tag == "h1")
    candidates = [slot for slot in h1_slots if parent.holds(slot) or slot.varies()]
    for ancestor in reversed(body.ancestors):
        if headline := [
            block
            for slot in candidates
            if ancestor.holds(slot)
            for block in content[slot]
        ]:
            break
    if ancestor is not parent or not headline or not body_start:
        return headline
    nearby_slots = (
        slot for slot in content if parent.holds(slot) and not slot.is_in_record()
    )
    varying_blocks = (
        block for slot in nearby_slots if slot.varies() for block in content[slot]
    )
    headline_start = min(headline)
    return headline + [
        block for block in varying_blocks if headline_start < block < body_start
    ]


def _add_headings(
    selected_blocks: set[TextBlock], body_nodes: dict[Slot, Node]
) -> list[str]:
    """Return the selected texts in document order, with any constant headings directly before them."""
    labels = (
        block
        for slot, node in body_nodes.items()
        if slot.tag in LABEL_TAGS
        for block in node.blocks
    )
    headlines = {
        block
        for slot, node in body_nodes.items()
        if slot.tag == "h1"
        for block in node.blocks
    }
    texts = {block.number: block.text for block in selected_blocks}
    # Skip <h1> blocks: a constant headline is the site name.
    for label in sorted(set(labels) - headlines, reverse=True):
        if label.number + 1 in texts:
            texts[label.number] = label.text
    return [texts[number] for number in sorted(texts)]
