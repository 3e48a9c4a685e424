"""Streaming job that maintains live scores for every fantasy matchup."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.jobs.quarantine import validate_payloads
from hashmark.operators.matchups import MATCHUP_KEYS, build_score_updates, scoreboard
from hashmark.scratch import materialize
from hashmark.sources.leagues import MATCHUP_FEED, parse_matchup_teams
from hashmark.sources.store import Store
from hashmark.sources.tables import MATCHUP_UPDATES, SCOREBOARD
from hashmark.streaming.inbox import LandingStreamSource, get_quarantine_table


def maintain_scoreboard(inbox: LandingStreamSource, store: Store) -> StreamingQuery:
    """Start a query that updates ``scoreboard`` with each matchup's score and lead change count.

    A late-arriving poll can add lead changes between two earlier polls, so the full update history
    is retained and every matchup in a micro-batch is recomputed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = validate_payloads(
            store,
            MATCHUP_FEED,
            batch_df,
            get_quarantine_table(SCOREBOARD),
            superseded=True,
        )
        teams_df = parse_matchup_teams(
            valid_df, keep=["league_id", "week", "seq"], lists=[]
        )
        updates_df = store.extend_groups(
            MATCHUP_UPDATES, materialize(build_score_updates(teams_df)), MATCHUP_KEYS
        )
        store.replace(
            SCOREBOARD, scoreboard(updates_df), keys=updates_df.select(*MATCHUP_KEYS)
        )

    polls_df = inbox.stream(MATCHUP_FEED.table)
    return inbox.start(polls_df, store, [SCOREBOARD, MATCHUP_UPDATES], process_batch)
