from hashmark.operators.shaping import (
    conform_types,
    flatten_structs,
    filter_by_values,
    add_literals_and_select,
    union_all,
)
from tests.support.frames import collect_sorted_rows


def test_conform_types_casts_only_canonical_columns(frame):
    df = frame(
        "player_id double, season long, week string, tags array<int>",
        (4046.0, 2023, "7", [1]),
    )
    conformed_df = conform_types(df)
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "string",
        "smallint",
        "tinyint",
        "array<int>",
    ]
    assert collect_sorted_rows(conformed_df) == [("4046", 2023, 7, [1])]


def test_filter_returns_all_rows_for_none_and_no_rows_for_empty_list(frame):
    weeks_df = frame("week int", (1,), (2,))
    assert [
        filter_by_values(weeks_df, week=values).count() for values in (None, [2, 3], [])
    ] == [2, 1, 0]


def test_add_literals_and_select_skips_missing_columns(frame):
    result_df = add_literals_and_select(
        frame("a int, b int", (1, 2)), {"season": 2024}, ["season", "team", "a"]
    )
    assert result_df.columns == ["season", "a"] and collect_sorted_rows(result_df) == [
        (2024, 1)
    ]


def test_union_all_aligns_different_schemas_by_column_name(frame):
    dfs = [frame("a int, b int", (1, 2)), frame("c int, a int", (3, 4))]
    assert collect_sorted_rows(union_all(dfs)) == [(1, 2, None), (4, None, 3)]


def test_flatten_structs_names_columns_by_field_path(frame):
    schema = "id int, meta struct<`a.b`: struct<c: int>, tags: array<int>>"
    flattened_df = flatten_structs(
        frame(schema, (1, {"a.b": {"c": 2}, "tags": [3]}), (2, None))
    )
    assert flattened_df.columns == ["id", "meta_a.b_c", "meta_tags"]
    assert collect_sorted_rows(flattened_df) == [(1, 2, [3]), (2, None, None)]
