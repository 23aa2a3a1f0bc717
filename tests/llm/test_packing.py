import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from sessionmill.llm import queries
from sessionmill.llm.packing import CAPACITIES, pack_best_fit, pack_sequences
from tests.llm.support import with_clashing_columns


def create_lengths_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, n_tokens long")


def validate_sequences_and_get_fill(rows):
    """Assert chunks are contiguous and use the smallest capacity that fits; return the fill ratio."""
    sequences = defaultdict(list)
    for row in rows:
        if row.n_tokens:
            sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
            assert chunk.offset == used_tokens
            used_tokens += chunk.n_tokens
        assert {chunk.capacity for chunk in chunks} == {
            min(c for c in CAPACITIES if c >= used_tokens)
        }
    return sum(row.n_tokens for row in rows) / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_opens_cheapest_bin_size_and_downsizes_bins():
    costs = {4: 5, 8: 8, 16: 20}
    assert pack_best_fit([11, 6, 3, 3, 2], costs) == [
        (0, 0, 16),
        (1, 0, 8),
        (0, 11, 16),
        (2, 0, 4),
        (0, 14, 16),
    ]
    assert pack_best_fit([5, 4, 3], {4: 5, 8: 8}) == [(0, 0, 8), (1, 0, 4), (0, 5, 8)]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_assigns_each_item_to_best_fit_bin(sizes):
    sizes = sorted(sizes, reverse=True)
    costs = {4: 5, 8: 8, 16: 20}
    free_space = []
    for item_index, (size, (bin_index, _, _)) in enumerate(
        zip(sizes, pack_best_fit(sizes, costs))
    ):
        if candidate_spaces := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidate_spaces)
        else:
            assert bin_index == len(free_space)
            remaining_size, eligible_capacities = sum(sizes[item_index:]), [
                c for c in costs if c >= size
            ]
            free_space.append(
                min(
                    eligible_capacities, key=lambda c: costs[c] / min(c, remaining_size)
                )
            )
        free_space[bin_index] -= size


def test_packs_every_token_once_regardless_of_row_order(spark):
    rng = random.Random(0)
    lengths = [4096, 4097, 1_000_000] + [
        int(rng.lognormvariate(6, 1)) + 1 for _ in range(3000)
    ]
    docs = with_clashing_columns(
        create_lengths_df(spark, enumerate(lengths)), "shard", "copy", "id"
    )
    rows = sorted(pack_sequences(docs, shard_pieces=700).collect())
    assert rows == sorted(
        pack_sequences(docs.repartition(5), shard_pieces=700).collect()
    )
    assert validate_sequences_and_get_fill(rows) > 0.98
    assert [(row.doc_id, row.token_start, row.n_tokens) for row in rows] == [
        (doc_id, start, min(4096, length - start))
        for doc_id, length in enumerate(lengths)
        for start in range(0, length, 4096)
    ]


def test_nulls_empty_documents_and_duplicate_rows(spark):
    edge_cases = [(1, None), (2, 0), (3, -5), (None, 10)]
    rows = pack_sequences(
        create_lengths_df(spark, edge_cases + [(7, 300)] * 2500), shard_pieces=500
    ).collect()
    validate_sequences_and_get_fill(rows)
    assert {row.doc_id for row in rows if row.sequence_id is None} == {1, 2, 3}
    assert sorted(row.copy for row in rows if row.doc_id == 7) == list(range(2500))
    rows_per_shard = Counter(row.sequence_id % 6 for row in rows if row.doc_id == 7)
    assert max(rows_per_shard.values()) < 600


def test_empty_table(spark):
    assert pack_sequences(create_lengths_df(spark, [])).collect() == []
    assert pack_sequences(create_lengths_df(spark, [(1, 0)])).first().capacity is None


def test_query_packs_all_corpus_tokens(spark, medium_dir, corpus_texts, library):
    rows = queries.packed_documents(spark, medium_dir).collect()
    assert sum(row.n_tokens for row in rows) == sum(
        map(len, library.encode(corpus_texts))
    )
    assert validate_sequences_and_get_fill(rows) > 0.98
