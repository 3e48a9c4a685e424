import random

import pytest

from hashmark.llm import jaccard, set_families
from hashmark.llm.jaccard import drop_near_duplicates, find_similar_groups
from tests.llm.made_up import (
    LONG_DOC_WORD_COUNT,
    ascii_lower,
    apply_random_edits,
    prose,
    words_of,
)
from tests.support.frames import collect_sorted_rows, collect_as_dict


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    neighbors = {
        a: {
            b
            for b, y in shingles.items()
            if a != b and x and 100 * len(x & y) >= percent * len(x | y)
        }
        for a, x in shingles.items()
    }
    component_ids = {}
    for root_id in sorted(shingles):
        frontier = {root_id} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, root_id)
            frontier = (
                set().union(*(neighbors[node] for node in frontier))
                - component_ids.keys()
            )
    return [
        (a, len(shingles[a]), component_ids[a], len(neighbors[a]))
        for a in sorted(shingles)
    ]


def families(seed: int) -> list[tuple]:
    """Generate clusters of near-duplicates around the similarity threshold, with random IDs.

    Includes independent edits of a base text, chains of cumulative edits and exact duplicates.
    """
    rng = random.Random(seed)
    texts = ["", "Two words", "two  WORDS", "É", "é"]
    for cluster_id in range(8):
        base_text = chained_text = prose((seed, cluster_id), rng.randint(30, 160))
        texts += [
            apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(25)
        ]
        texts += [
            chained_text := apply_random_edits(chained_text, 2, rng) for _ in range(10)
        ]
        texts += [
            f"{base_text} {prose('footer', n_words)}" for n_words in (5, 20, 40, 60)
        ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(set_families, "SETS_PER_BLOCK", 4)


@pytest.mark.parametrize(("seed", "percent"), [(1, 75), (2, 50), (3, 100)])
def test_groups_and_link_counts_match_brute_force(corpus, small_blocks, seed, percent):
    rows = families(seed)
    groups_df = find_similar_groups(corpus(rows), percent=percent, count_links=True)
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows, 5, percent)


def test_skipping_pairs_within_cores_preserves_connected_components(
    corpus, small_blocks
):
    rows = families(4)
    assert collect_sorted_rows(find_similar_groups(corpus(rows))) == [
        r[:3] for r in brute_force_clusters(rows, 5, 75)
    ]


def test_handles_sets_with_only_frequent_tokens(corpus):
    rng = random.Random(6)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for n in range(250)
    ]
    groups_df = find_similar_groups(corpus(rows), width=1, count_links=True)
    assert collect_sorted_rows(groups_df) == brute_force_clusters(rows, 1, 75)


def test_threshold_is_inclusive_and_lowest_id_is_kept(corpus):
    docs_df = corpus(
        [(7, "a b c d e f g h"), (3, "A b c d e f g"), (5, "a b c d e f"), (9, None)]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.filter("doc_id != 7")
    )


def test_large_near_duplicate_clusters_need_few_comparisons(
    corpus, small_blocks, monkeypatch
):
    rng, pair_counts = random.Random(7), []
    versions = [
        f"{prose('popular', 400)} {prose(suffix_seed, 100)}" for suffix_seed in (1, 2)
    ]
    original_block_pairs = jaccard._block_pairs

    def spy_block_pairs(*args):
        pairs_df = original_block_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_block_pairs", spy_block_pairs)
    groups_df = find_similar_groups(
        corpus((n, apply_random_edits(versions[n % 2], 2, rng)) for n in range(1000))
    )
    assert collect_as_dict(groups_df, "doc_id", "component_id") == {
        n: n % 2 for n in range(1000)
    }
    assert sum(pair_counts) < 10


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, corpus):
    duplicate_id_df = corpus([(8, "one text"), (8, "another text")])
    assert collect_sorted_rows(
        find_similar_groups(odd_docs.union(duplicate_id_df))
    ) == [
        (-5, 56, -5),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (8, 1, 8),
        (2**63 - 1, LONG_DOC_WORD_COUNT - 4, 2**63 - 1),
    ]
    assert collect_sorted_rows(find_similar_groups(no_docs)) == []
