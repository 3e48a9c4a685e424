import random
from itertools import combinations

import pytest

from hashmark.llm.line_dedup import deduplicate_lines, drop_copied_lines
from tests.llm.made_up import EDGE_CASE_IDS, prose
from tests.support.frames import collect_sorted_rows, collect_as_dict


def lines(*seeds: object, words: int = 14) -> str:
    """Generate one line per seed. By default, it takes two lines to reach the minimum block size."""
    return "\n".join(prose(seed, words) for seed in seeds)


def test_removes_duplicate_blocks_only_from_later_document(corpus):
    first, second = lines(*"abcde"), lines(*"xyz")
    later = "\n".join([lines("own"), f"  {lines('b')}\r", "", lines(*"c1e2yz")])
    result_df = deduplicate_lines(corpus([(3, later), (1, first), (2, second)]))
    assert collect_sorted_rows(result_df) == [
        (1, first, 5, 0, []),
        (2, second, 3, 0, []),
        (3, lines("own", *"12"), 9, 6, [(1, 3, 1), (5, 5, 1), (7, 8, 2)]),
    ]


def test_removes_short_blocks_between_edits_in_near_duplicate(corpus):
    docs_df = corpus(
        [(1, lines(*"abcdefg")), (2, lines(*"a1cd2f3")), (3, lines(*"a4f"))]
    )
    expected = [(1, lines(*"abcdefg")), (2, lines(*"123")), (3, lines(*"a4f"))]
    assert collect_sorted_rows(drop_copied_lines(docs_df), "doc_id", "text") == expected


def test_short_blocks_from_one_source_do_not_mask_next_source(corpus):
    docs_df = corpus(
        [(1, lines(*"abxcyd")), (2, lines(*"cdze")), (3, lines(*"ab1cd2e"))]
    )
    assert collect_as_dict(deduplicate_lines(docs_df), "doc_id", "text")[3] == lines(
        *"12"
    )


def test_lines_adjacent_in_only_one_document_do_not_form_a_block(corpus):
    result_df = deduplicate_lines(corpus([(1, lines(*"axb")), (2, lines(*"abc"))]))
    assert collect_as_dict(result_df, "doc_id", "n_removed_lines") == {1: 0, 2: 0}


def test_removes_frequent_line_only_inside_duplicate_block(corpus):
    rows = [(doc_id, f"{lines(doc_id)}\nShare this") for doc_id in range(30)]
    article = f"{lines('a')}\nShare this\n{lines('b')}"
    result_df = deduplicate_lines(
        corpus([*rows, (30, article), (31, f"{article}\nThe end")])
    )
    assert collect_sorted_rows(
        result_df.filter("n_removed_lines > 0"), "doc_id", "text"
    ) == [(31, "The end")]


def test_keeps_only_first_occurrence_of_widely_duplicated_passage(corpus):
    rows = [(doc_id, lines(doc_id, "a", "b")) for doc_id in range(300)]
    expected = [rows[0], *((doc_id, lines(doc_id)) for doc_id in range(1, 300))]
    assert (
        collect_sorted_rows(deduplicate_lines(corpus(rows)), "doc_id", "text")
        == expected
    )


def test_keeps_only_first_occurrence_of_consistently_ordered_lines(corpus):
    rng = random.Random(5)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(60):
        line_seeds = sorted(rng.sample(range(150), rng.randint(1, 8)))
        rows.append((doc_id, lines(*line_seeds, words=30)))
        expected.append(
            (
                doc_id,
                lines(*(seed for seed in line_seeds if seed not in seen), words=30),
            )
        )
        seen.update(line_seeds)
    assert (
        collect_sorted_rows(deduplicate_lines(corpus(rows)), "doc_id", "text")
        == expected
    )


def test_removes_reordered_and_repeated_blocks(corpus):
    rows = [(1, lines(*"abxcd")), (2, lines(*"cd1ab2cd"))]
    assert collect_sorted_rows(
        deduplicate_lines(corpus(rows)), "text", "removed"
    ) == sorted(
        [(lines(*"abxcd"), []), (lines(*"12"), [(0, 1, 1), (3, 4, 1), (6, 7, 1)])]
    )


def test_attributes_block_to_first_document_where_its_lines_are_contiguous(corpus):
    rows = [
        (1, lines(*"axb")),
        (2, lines(*"yab")),
        (3, lines(*"abz")),
        (3, lines(*"abz")),
    ]
    modified_df = deduplicate_lines(corpus(rows)).filter("n_removed_lines > 0")
    assert (
        collect_sorted_rows(modified_df, "doc_id", "text", "removed")
        == [(3, lines("z"), [(0, 1, 2)])] * 2
    )


@pytest.mark.parametrize("rare_count", [1, 20])
def test_block_removal_matches_brute_force(corpus, rare_count):
    rng, first_doc_by_block, rows, expected = random.Random(7), {}, [], []
    line_pool = [
        f"{seed} {prose(seed, rng.choice([1, 5, 9, 14, 30]))}" for seed in range(25)
    ]
    for doc_id in range(150):
        doc_lines = [f"Title {doc_id}", *rng.sample(line_pool, rng.randint(1, 12))]
        spans = (
            tuple(doc_lines[start:end])
            for start, end in combinations(range(len(doc_lines) + 1), 2)
        )
        blocks = {span for span in spans if sum(map(len, span)) >= 100}
        duplicate_blocks = sorted(
            blocks & first_doc_by_block.keys(), key=first_doc_by_block.get, reverse=True
        )
        source_by_line = {
            line: first_doc_by_block[block]
            for block in duplicate_blocks
            for line in block
        }
        lines_to_remove = {
            line
            for source_id in source_by_line.values()
            for line in rows[source_id][1].split("\n")
        }
        rows.append((doc_id, "\n".join(doc_lines)))
        expected.append(
            (
                doc_id,
                "\n".join(line for line in doc_lines if line not in lines_to_remove),
            )
        )
        first_doc_by_block = dict.fromkeys(blocks, doc_id) | first_doc_by_block
    result_df = deduplicate_lines(corpus(rows), rare_count=rare_count)
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected


def test_drops_exact_duplicates_of_any_length_and_preserves_other_columns(corpus):
    docs_df = corpus(
        [(0, "Hi\nthere"), (99, None), *((doc_id, "Hi\n") for doc_id in range(1, 50))]
    )
    deduplicated_df = drop_copied_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.filter("doc_id IN (0, 1, 99)")
    )


def test_deduplicates_document_concatenated_from_thousands_of_sources(corpus):
    source_texts = [prose(doc_id, 30) for doc_id in range(3000)]
    docs_df = corpus(
        [*enumerate(source_texts), (3000, "\n".join(["Anthology", *source_texts]))]
    )
    assert collect_sorted_rows(
        deduplicate_lines(docs_df).filter("doc_id = 3000"), "text"
    ) == [("Anthology",)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(
        deduplicate_lines(odd_docs), "doc_id", "n_removed_lines"
    ) == [(doc_id, 0) for doc_id in EDGE_CASE_IDS]
    assert collect_sorted_rows(drop_copied_lines(odd_docs)) == collect_sorted_rows(
        odd_docs.filter("doc_id IS NOT NULL")
    )
    assert collect_sorted_rows(deduplicate_lines(no_docs)) == []
