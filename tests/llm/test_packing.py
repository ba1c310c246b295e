from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglathe.llm.cutting_stock import solve_cutting_stock
from loglathe.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from loglathe.operators.local import create_local_df
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.brute_force import load_public_tokenizer
from tests.llm.corpora import create_docs_df, edge_case_texts, with_conflicting_columns


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30) | st.integers(0, 10**11)))
def test_cutting_stock_solution_meets_demand_exactly(demand):
    packed_counts = Counter()
    for pattern, multiplicity in solve_cutting_stock(demand, 40).items():
        assert 0 < sum(pattern) <= 40 and multiplicity > 0
        packed_counts.update(
            {length: multiplicity * count for length, count in Counter(pattern).items()}
        )
    assert packed_counts == +Counter(demand)


def test_column_generation_reaches_optimum_on_greedy_worst_case():
    assert (
        solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100).total()
        < 11_000
    )
    assert (
        solve_cutting_stock(
            {501: 6000, 252: 6000, 251: 6000, 248: 12_000}, 1000
        ).total()
        == 9000
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = edge_case_texts() | {None: "no id"}
    tokenizer = load_public_tokenizer()
    packed_df = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(create_docs_df(spark, texts.items())), 128
        ),
        128,
    )
    sequences = {
        row[0]: row[1:] for row in rows_of(assemble_sequences(packed_df, 128, pad_id=7))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for token_ids, _, lengths in sequences.values():
        assert np.frombuffer(token_ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            128 - sum(lengths)
        )

    reconstructed = defaultdict(list)
    for chunk in packed_df.drop("ids").orderBy("start").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id])
        sequence = np.frombuffer(sequences[chunk.sequence_id][0], "<u4")
        reconstructed[chunk.doc_id] += sequence[chunk.offset :][: chunk.length].tolist()
    assert reconstructed == {
        doc_id: tokenizer.encode(text or "").ids + [0] for doc_id, text in texts.items()
    }


def test_duplicate_chunks_get_distinct_slots(spark):
    schema = "doc_id long, start int, length int, rank string, offset int"
    chunks_df = create_local_df(spark, [(1, 0, 4, "mine", -1)] * 30, schema)
    result_df = pack_chunks(chunks_df.repartition(4), 12).select(
        "sequence_id", "offset", "rank"
    )
    assert_rows_equal(
        result_df,
        [
            (sequence_id, offset, "mine")
            for sequence_id in range(10)
            for offset in (0, 4, 8)
        ],
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            create_local_df(
                spark,
                [(1, 0, 13), (2, 0, None), (3, 0, 1)],
                "doc_id long, start int, length int",
            ),
            12,
        )
