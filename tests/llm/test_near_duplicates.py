"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from tallymart.llm import near_duplicates
from tallymart.llm.minhash import MinHash
from tallymart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    split,
    sort_rows,
    words,
)

MINHASH = MinHash(shingle_words=4)


def get_shingles(text):
    tokens = [word.encode().lower() for word in split(text)]
    return {tuple(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))}


def brute_force_clusters(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, other_shingles in enumerate(shingle_sets[:i]):
            if shingles and 100 * len(shingles & other_shingles) >= 80 * len(
                shingles | other_shingles
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_near_duplicate_rows():
    """Build many copies above and below the threshold, a transitive chain, shared boilerplate and borderline pairs."""
    rng = random.Random(1)
    base = words(120, 1)
    chain = words(400, 2)
    texts = [" ".join(base)] * 30 + [
        " ".join(base).upper().replace("É", "é"),
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
    ]
    for copy_index in range(70):
        edited = list(base)
        for i in rng.sample(range(120), rng.randint(1, 5)):
            edited[i] = f"edit{copy_index // 2}"
        texts += [" ".join(edited), " ".join(edited[2:])][: 1 + copy_index % 2]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(words(103, 3) + words(suffix_len, 100 + suffix_len + seed))
        for suffix_len in range(8, 30)
        for seed in (0, 50)
    ]
    for seed in range(10, 30):
        texts += [" ".join(words(103, seed)), " ".join(words(83 - seed % 2, seed))]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_size", [256, 8])
def test_groups_match_brute_force(spark, block_size):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows, clashing=True), MINHASH, block_size
    )
    assert sort_rows(groups_df.collect()) == sort_rows(brute_force_clusters(rows))


def test_skips_pairwise_comparison_when_only_boilerplate_is_shared(spark, monkeypatch):
    def spy_remaining_tiles(*args, original_fn=near_duplicates._remaining_tiles):
        tiles_df = original_fn(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    tile_row_counts = []
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    rows = [
        (doc_id, " ".join(words(100, 0) + words(18, doc_id)))
        for doc_id in range(1, 1500)
    ]
    assert (
        find_near_duplicate_groups(create_documents_df(spark, rows), MINHASH)
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert tile_row_counts == [0]


def test_keeps_one_row_per_group(spark, as_on_a_cluster):
    rows = make_edge_case_rows() + [
        (20, " ".join(words(100, 20))),
        (19, " ".join(words(98, 20))),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicate_rows = {rows[9], rows[13]}
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        set(rows) - duplicate_rows
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
