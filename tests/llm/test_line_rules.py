import pyarrow as pa
import pytest

from hashmark.llm.line_rules import LINE_RULES, clean_lines
from hashmark.llm.text_stats import split_lines
from tests.llm.made_up import LONG_DOC_WORD_COUNT, prose
from tests.support.frames import get_executed_plan, collect_sorted_rows, collect_as_dict


@pytest.mark.parametrize(
    ("line", "failed"),
    [
        ("It rained all day.", []),
        ('She asked: "why?"', []),
        ("今日は雨です。明日は晴れ", []),
        ("It rained. Then the line was cut o", []),
        ("Profits rose 5% & costs fell.", []),
        ("A heading without a full stop", ["punctuation"]),
        ("BUY!! NOW!! CHEAP!!", ["punctuation"]),
        ("win$$$ big### today.", ["punctuation"]),
        ("News | Sport | Local weather.", ["navigation"]),
        ("« Read more...", ["navigation"]),
        ("© 2024 Nobody. All rights reserved.", ["boilerplate"]),
        (f"{prose(1, 40)} The privacy policy was the reason.", []),
    ],
)
def test_line_fails_expected_rules(line, failed):
    lines = split_lines(pa.array([line]))
    assert [name for name, rule in LINE_RULES.items() if rule(lines)[0]] == failed


def test_failing_lines_are_removed_and_counted_once(corpus):
    first, second = prose(1, 60), prose(2, 60)
    text = f"Home | News | Contact\n{first}\n\nOK.\nClick here\nOK.\n{second}"
    cleaned_df = clean_lines(corpus([(1, text)]))
    count_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    ]
    assert collect_sorted_rows(cleaned_df, "text", *count_columns, "kept") == [
        (f"{first}\n\nOK.\n{second}", 1, 1, 1, 29, True)
    ]
    assert "Exchange" not in get_executed_plan(cleaned_df)


def test_statistics_match_hand_computed_values(corpus):
    docs_df = corpus(
        [(1, "a b c d é\n \n \na b c d é\na b c d é \n#1 <😀>"), (2, "a b c d é")]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_sorted_rows(clean_lines(docs_df), *columns) == [
        (1, 17, 20, 3, 1, 15),
        (2, 5, 5, 0, 0, 0),
    ]


def test_values_exactly_at_threshold_pass(corpus):
    seventy_chars = " ".join(f"word{n}x." for n in range(10))
    repeated_text = "a b c d e. x a b c d e."
    texts = {
        "ten words": seventy_chars,
        "nine words": seventy_chars[8:],
        "30% lost": f"{seventy_chars}\n{'x' * 30}",
        "more lost": f"{seventy_chars}\n{'x' * 31}",
        "20% repeated": f"{repeated_text} {prose(1, 39)}",
        "more repeated": f"{repeated_text} {prose(1, 38)}",
    }
    result_rows = collect_sorted_rows(
        clean_lines(corpus(enumerate(texts.values()))), "doc_id", "base_failed", "kept"
    )
    assert {name: row[1:] for name, row in zip(texts, result_rows)} == {
        "ten words": (False, True),
        "nine words": (True, False),
        "30% lost": (False, True),
        "more lost": (False, False),
        "20% repeated": (False, True),
        "more repeated": (True, False),
    }


def test_custom_rules_replace_defaults(corpus):
    rules = {"digits": lambda lines: lines.matching(r"\d")}
    cleaned_df = clean_lines(corpus([(1, "no stop\npage 2")]), rules=rules)
    assert collect_as_dict(cleaned_df, "text", "n_digits_lines") == {"no stop": 1}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(clean_lines(odd_docs), "doc_id", "n_words", "kept") == [
        (-5, 60, True),
        (-5, 60, True),
        (1, 0, False),
        (2, 0, False),
        (3, 0, False),
        (4, 3, False),
        (2**63 - 1, LONG_DOC_WORD_COUNT, True),
    ]
    assert collect_sorted_rows(clean_lines(no_docs)) == []
