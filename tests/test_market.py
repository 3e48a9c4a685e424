import random

import pytest
from pyspark.sql.functions import levenshtein

from hashmark.operators.boards import exclude_positions
from hashmark.operators.fuzzy import find_similar_names
from hashmark.operators.market import attach_adp, find_adp_columns, match_players
from tests.support.frames import collect_sorted_rows


@pytest.mark.parametrize(
    "names, expected",
    [
        (["adp_mean", "std_dev"], ("adp_mean", "std_dev")),
        (["ADP_low", "adp", "stdev", "adp_stdev"], ("adp", "adp_stdev")),
        (["adp_stdev", "Mean_ADP"], ("Mean_ADP", "adp_stdev")),
        (["adp_std", "adp_mean"], ("adp_std", None)),
        (["avg_pick"], (None, None)),
    ],
)
def test_adp_columns_are_found_by_name(names, expected):
    assert find_adp_columns(["player_id", *names]) == expected


def test_attaching_adp_keeps_every_player(frame):
    player_values = frame(
        "player_id string, vor double", ("a", 50.0), ("b", 50.0), ("c", 50.0)
    )
    market = frame("player_id string, avg_pick double", ("a", 2.5), ("b", 0.0))
    result = attach_adp(player_values, market, adp_column="avg_pick")
    expected = [("a", 2.5, None, 20), ("b", 0, None, None), ("c", None, None, None)]
    assert collect_sorted_rows(result.drop("vor")) == expected
    assert (
        collect_sorted_rows(attach_adp(player_values, market), "adp", "value_vs_adp")
        == [(None, None)] * 3
    )


def test_duplicate_names_fan_out_unless_matched_by_position(frame):
    schema = "season int, full_name string, position string"
    entries = frame(
        schema, (2024, "Ana", "rb"), (2024, "ana", "RB"), (2024, None, "RB")
    )
    crosswalk = frame(
        f"{schema}, sleeper_id string",
        (2024, "Ana", "RB", "1"),
        (2024, "Ana", "QB", "2"),
        (2023, "Ana", "RB", "3"),
        (2024, None, "RB", "4"),
    )
    assert collect_sorted_rows(match_players(entries, crosswalk), "player_id") == [
        ("1",),
        ("2",),
    ]
    matched_by_position = match_players(entries, crosswalk, by_position=True)
    assert collect_sorted_rows(matched_by_position, "player_id", "position") == [
        ("1", "rb")
    ]


def test_exclude_positions_keeps_null_positions(frame):
    players = frame("position string", ("QB",), ("LB",), ("K",), (None,))
    assert collect_sorted_rows(exclude_positions(players)) == [("K",), ("QB",), (None,)]


@pytest.mark.parametrize(
    "bucket_size", [1000, 2, 0], ids=["pieces", "both keys", "deletions"]
)
def test_find_similar_names_returns_exactly_the_pairs_within_two_edits(
    frame, bucket_size
):
    rng = random.Random(5)

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            idx = rng.randint(0, len(name))
            name = (
                name[:idx]
                + rng.choice(["", "a", "b", "c"])
                + name[idx + rng.randint(0, 1) :]
            )
        return name

    originals = {
        "".join(rng.choices("abc", k=size)) for size in [*range(1, 24)] * 12 + [300]
    }
    known_names = frame("season int, known string", *[(1, name) for name in originals])
    typos = {add_typos(name) for name in sorted(originals) * 6} - {""}
    query_names = frame("season int, folded string", *[(1, name) for name in typos])
    all_pairs = query_names.join(known_names, "season").withColumn(
        "edits", levenshtein("folded", "known")
    )
    result = find_similar_names(query_names, known_names, bucket_size)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        all_pairs.filter("edits <= 2")
    )
