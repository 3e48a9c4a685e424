"""Streaming alerts on changes in average draft position (ADP)."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.jobs.quarantine import validate_payloads
from hashmark.operators.market import SERIES_KEYS, quotes, detect_adp_shifts
from hashmark.scratch import materialize
from hashmark.sources.adp_feeds import ADP_FEED, market_entries
from hashmark.sources.store import Store
from hashmark.sources.tables import ADP_ALERTS, ADP_QUOTES
from hashmark.streaming.inbox import LandingStreamSource, get_quarantine_table


def maintain_adp_alerts(inbox: LandingStreamSource, store: Store) -> StreamingQuery:
    """Start a query that updates ``adp_alerts`` with quote-to-quote shifts of a round or more.

    A late snapshot is ordered between stored quotes, which can add or retract alerts on either
    side. Each series in a batch is therefore recomputed in full, and other series are untouched.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = validate_payloads(
            store, ADP_FEED, batch_df, get_quarantine_table(ADP_ALERTS), superseded=True
        )
        quotes_df = materialize(quotes(market_entries(valid_df)))
        series_df = store.extend_groups(ADP_QUOTES, quotes_df, SERIES_KEYS)
        store.replace(
            ADP_ALERTS,
            detect_adp_shifts(series_df),
            keys=quotes_df.select(*SERIES_KEYS),
        )

    return inbox.start(
        inbox.stream(ADP_FEED.table), store, [ADP_ALERTS, ADP_QUOTES], process_batch
    )
