"""Quarantine invalid payloads so that ingestion can continue without silent data loss."""

import logging

from pyspark.sql import DataFrame

from hashmark.errors import RejectedInputError
from hashmark.operators.shaping import union_all
from hashmark.scratch import materialize
from hashmark.sources.feeds import FEEDS
from hashmark.sources.landing import Landing
from hashmark.sources.payloads import Feed
from hashmark.sources.store import Store, Table
from hashmark.sources.tables import QUARANTINE

log = logging.getLogger(__name__)

_KEY = ["seq", "feed"]


def quarantine_rejects(
    store: Store,
    feed: Feed,
    df: DataFrame,
    quarantine: Table = QUARANTINE,
    strict: bool = False,
) -> DataFrame:
    """Checkpoint the output of ``Feed.worth_keeping``, quarantine rejects and return valid rows.

    With ``strict``, any rejected payload raises ``RejectedInputError`` and nothing is written.
    """
    df = materialize(df)
    rejected_df = feed.rejects(df)
    if strict:
        if first := rejected_df.select("seq", "reason").orderBy("seq").first():
            raise RejectedInputError(
                f"{feed.table} seq {first.seq} is rejected: {first.reason}"
            )
    elif store.insert_new(quarantine, rejected_df, _KEY):
        log.info("Rejected %s are listed in %s", feed.table, store.path(quarantine))
    return feed.accepted(df)


def validate_payloads(
    store: Store,
    feed: Feed,
    raw_df: DataFrame,
    quarantine: Table = QUARANTINE,
    *,
    superseded: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rejects and return the latest valid payload for each request.

    With ``superseded``, also return older valid payloads.
    """
    screened_df = feed.worth_keeping(feed.screen(raw_df), superseded=superseded)
    return quarantine_rejects(store, feed, screened_df, quarantine, strict)


def quarantine_all(landing: Landing, store: Store) -> DataFrame:
    """Validate every landed response from all six feeds and quarantine the invalid ones."""
    rejects = union_all(
        feed.rejects(feed.screen(landing.documents(feed.table))) for feed in FEEDS
    )
    store.insert_new(QUARANTINE, materialize(rejects.dropDuplicates(_KEY)), _KEY)
    return store.read(QUARANTINE)
