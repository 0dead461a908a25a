import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.llm.components import connected_components
from sensorframe.llm.near_dedup import find_near_duplicates
from sensorframe.llm.setsketch import JointLikelihood, merge_sketches, sketch_sets
from sensorframe.llm.shingles import build_shingle_sets, find_similar_pairs
from tests.helpers import run_concurrently, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


def reference_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Group near-duplicates by checking the Jaccard similarity of every pair of rows."""
    shingle_sets, labels = [reference_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        for label in labels
    ]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in member_ids
    ]
    return sort_rows(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build large borderline groups, a long chain, shared boilerplate, and pairs at and just below the similarity threshold."""
    base_text = generate_text(10, 200)
    boilerplate = generate_text(11, 150)
    chain_words = generate_text(12, 700).split()
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(150)]
    texts += [
        f"{boilerplate} {generate_text(seed // 2, 10 + seed // 2 % 50)} {seed}"
        for seed in range(200, 300)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    for prefix, n_shared in (("on", 75), ("under", 74)):
        words = [f"{prefix}{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    random.Random(1).shuffle(texts)
    return EDGE_CASE_ROWS + list(enumerate(texts, 100))


@pytest.fixture(scope="module")
def found(spark):
    def collect_duplicate_groups(block_texts):
        groups_df = find_near_duplicates(
            create_documents_df(spark, make_near_duplicate_rows()),
            block_texts=block_texts,
        )
        return collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id")

    with run_concurrently(collect_duplicate_groups, [256, 8]) as futures:
        yield futures


@pytest.mark.parametrize("block_texts", [256, 8])
def test_duplicate_groups_match_brute_force(found, block_texts):
    assert found[block_texts].result() == reference_duplicate_groups(
        make_near_duplicate_rows()
    )


def test_shingle_sets_and_similar_pairs_match_reference():
    texts = [
        text for _, text in make_near_duplicate_rows() if reference_shingles(text)
    ][:80]
    reference_sets = [reference_shingles(text) for text in texts]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    assert shingle_sets.sizes.tolist() == [len(shingles) for shingles in reference_sets]
    pairs = combinations(range(len(texts)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(reference_sets[a] & reference_sets[b])
        >= 75 * len(reference_sets[a] | reference_sets[b])
    ]
    assert list(zip(*find_similar_pairs(shingle_sets, 75), strict=True)) == expected


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 900, np.uint64)
    subsets = [elements[:1], elements[:600], elements[400:], elements, elements[:0]]
    singleton, left, right, union, empty = sketch_sets(
        np.concatenate(subsets), np.array([len(subset) for subset in subsets])
    )
    assert np.array_equal(merge_sketches(left, right), union) and np.array_equal(
        merge_sketches(singleton, left), left
    )
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("own", "common", "other"),
    [(50, 300, 50), (0, 3, 1), (200, 200, 200), (300, 0, 300)],
)
def test_joint_likelihood_estimates_jaccard_and_prunes_only_dissimilar_pairs(
    own, common, other
):
    n_pairs, union_size = 300, own + common + other
    elements = np.random.default_rng(2).integers(
        0, 2**64, (n_pairs, union_size), np.uint64
    )
    sizes = np.full(n_pairs, own + common), np.full(n_pairs, common + other)
    left_sketches = sketch_sets(elements[:, : own + common].ravel(), sizes[0])
    likelihood = JointLikelihood(
        left_sketches, sketch_sets(elements[:, own:].ravel(), sizes[1]), *sizes
    )
    errors = likelihood.estimate() - common / union_size
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.035
    assert (
        likelihood.may_reach(0.75).tolist() == [common / union_size >= 0.75] * n_pairs
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, leaf) for leaf in range(100, 400)],
        (7, 7),
        (500, 100),
    ]
    components_df = connected_components(
        create_df(spark, edges, "node long, root long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 400), 500], 100)
