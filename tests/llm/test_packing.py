"""Test that packed sequences are full, load-balanced and preserve every document."""

from collections import Counter, defaultdict
from random import Random

from tests.llm.support import CORPORA, create_documents_df, decode_token_ids
from tests.support import get_physical_plan
from tillhouse.llm.packing import pack_documents, explode_sequence_pieces
from tillhouse.llm.queries import END_ID


def create_docs_with_lengths(spark, lengths: list[int]):
    """Create a single-partition DataFrame of documents with the given token counts."""
    return create_documents_df(
        spark, enumerate("a " * (length - 1) for length in lengths)
    ).coalesce(1)


def test_every_token_is_packed_exactly_once(spark, rows, word_tokenizer, library_ids):
    sequences_df = pack_documents(
        create_documents_df(spark, rows).repartition(3), word_tokenizer, END_ID
    )
    packed_tokens = Counter()
    sequence_lengths = Counter()
    for piece in explode_sequence_pieces(sequences_df).orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.context]
        assert (
            0
            < piece.length
            == len(decode_token_ids(piece.ids))
            <= piece.context - piece.offset
        )
        sequence_lengths[piece.sequence_id, piece.context] += piece.length
        indexed_tokens = enumerate(decode_token_ids(piece.ids), piece.start)
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
        )
    encoded_docs = [(doc_id, library_ids(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert (
        sum(length < context for (_, context), length in sequence_lengths.items()) <= 3
    )


def test_gaps_are_filled_from_shorter_tiers(spark, word_tokenizer):
    docs = create_docs_with_lengths(spark, [50, 14, 30, 2, 16, 60, 9])
    packed = pack_documents(docs, word_tokenizer, END_ID, tiers=(16, 32, 64)).collect()
    layout = [
        (row.context, [(p.doc_id, p.start, p.length) for p in row.pieces])
        for row in packed
    ]
    assert sorted(layout) == [
        (16, [(4, 0, 16)]),
        (16, [(6, 4, 5)]),
        (32, [(2, 0, 30), (6, 2, 2)]),
        (64, [(0, 0, 50), (1, 0, 14)]),
        (64, [(5, 0, 60), (3, 0, 2), (6, 0, 2)]),
    ]


def test_steps_are_load_balanced_across_devices(spark, word_tokenizer):
    random = Random(2)
    docs = create_docs_with_lengths(
        spark, [int(random.lognormvariate(3, 1)) + 1 for _ in range(6000)]
    )
    steps = defaultdict(list)
    for row in pack_documents(
        docs, word_tokenizer, END_ID, (64, 128, 256), devices=4
    ).collect():
        steps[row.step_id].append(row)
    busy_time = total_device_time = partial_steps = 0
    for step in steps.values():
        assert len({row.context for row in step}) == 1
        device_tokens, device_costs = Counter(), Counter()
        for row in step:
            device_tokens[row.device] += row.context
            device_costs[row.device] += sum(piece.length**2 for piece in row.pieces)
        partial_steps += list(device_tokens.values()) != [256] * 4
        busy_time = busy_time + device_costs.total()
        total_device_time = total_device_time + 4 * max(device_costs.values())
    assert {step[0].context for step in steps.values()} == {64, 128, 256}
    assert partial_steps <= 3
    assert busy_time > 0.97 * total_device_time


def test_packing_is_order_independent_and_avoids_shuffle(spark, word_tokenizer):
    forward_df, reversed_df = (
        pack_documents(
            create_documents_df(spark, rows).coalesce(1), word_tokenizer, END_ID
        )
        for rows in (CORPORA["ordinary"], CORPORA["ordinary"][::-1])
    )
    assert forward_df.collect() == reversed_df.collect()
    assert "Exchange" not in get_physical_plan(forward_df)
