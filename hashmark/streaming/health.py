"""Daily volume, redelivery and failure metrics for the response feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hashmark.operators.shaping import union_all
from hashmark.scratch import materialize
from hashmark.sources.feeds import FEEDS
from hashmark.sources.store import Store
from hashmark.sources.tables import FEED_HEALTH, FEED_RECEIPTS
from hashmark.streaming.inbox import LandingStreamSource

# The alarm is set when a feed's daily payload rejection rate exceeds 1 / ALARM_RATIO.
ALARM_RATIO = 10


def compute_daily_health(receipts_df: DataFrame) -> DataFrame:
    """Compute deliveries, distinct payloads, rejects and the alarm per feed and arrival date."""
    payloads_df = receipts_df.groupBy("feed", "day", "seq", "failed").agg(
        expr("sum(count) AS count")
    )
    daily_df = payloads_df.groupBy("feed", "day").agg(
        expr("sum(count) AS deliveries"),
        expr("count(*) AS payloads"),
        expr("count_if(failed) AS rejected"),
        expr("max(seq) AS last_seq"),
    )
    return daily_df.selectExpr("*", f"rejected * {ALARM_RATIO} > payloads AS alarm")


def maintain_feed_health(inbox: LandingStreamSource, store: Store) -> StreamingQuery:
    """Start a query that updates ``feed_health`` for all six feeds.

    Redeliveries are counted, so a retried batch cannot be detected from its rows alone. Receipts
    are therefore stored with their batch ID, and only the affected days are recomputed from them.
    """
    deliveries_df = union_all(
        feed.screen(inbox.stream(feed.table)).selectExpr(
            f"'{feed.table}' AS feed",
            "date(landed_at) AS day",
            "seq",
            "content IS NULL AS failed",
        )
        for feed in FEEDS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).count()
        receipts_df = counts_df.selectExpr(
            "*", f"{batch_id} AS batch_no", "year(day) AS year"
        )
        history_df = store.extend_groups(
            FEED_RECEIPTS, materialize(receipts_df), ["year", "day", "feed"]
        )
        store.replace(
            FEED_HEALTH,
            compute_daily_health(history_df),
            keys=history_df.select("day", "feed"),
        )

    return inbox.start(
        deliveries_df, store, [FEED_HEALTH, FEED_RECEIPTS], process_batch
    )
