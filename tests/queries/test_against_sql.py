import json

import pytest


@pytest.mark.parametrize("query", ["ingest_leagues"])
def test_ingest_leagues_preserves_scoring_settings(run, query):
    actual = {
        row["league_id"]: (
            row["season"],
            row["seq"],
            json.loads(row["scoring_json"]),
            row["rule_count"],
        )
        for row in run.result(query).to_pylist()
    }
    expected = {}
    for row in run.stated("current_leagues").to_pylist():
        scoring = json.loads(row["doc"])["scoring_settings"]
        expected[row["league_id"]] = (row["season"], row["seq"], scoring, len(scoring))
    assert actual == expected
    assert run.result(query)["host"].to_pylist() == ["sleeper"] * len(expected)
