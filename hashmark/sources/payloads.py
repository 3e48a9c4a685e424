"""Validation, deduplication and quarantine logic shared by all API response feeds.

A validated DataFrame has one row per delivery, with the request columns and three more:

``content``  the raw or parsed payload, depending on the feed; null if rejected
``reason``   the rejection reason; null if accepted
``payload``  the raw payload, retained only if rejected
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.functions import json_text
from hashmark.operators.picking import latest_per_key
from hashmark.operators.shaping import conform_types, evaluate_once

IS_EMPTY = "coalesce(payload, '') = ''"
IS_INVALID_JSON = f"{json_text.parse('payload')} IS NULL"


def payload_if_sql(condition: str) -> str:
    """Build SQL for the raw payload if ``condition`` holds, to be parsed after deduplication."""
    return f"CASE WHEN {condition} THEN payload END"


@dataclass(frozen=True)
class Feed:
    """A landing table of API responses, with its parsing and validation rules.

    ``content`` is a SQL expression over the table's columns that is null for an invalid payload.
    The rejection reason is the first match in ``reasons``, defaulting to ``bad_shape``.
    """

    table: str
    request: tuple[str, ...]
    content: str
    reasons: tuple[tuple[str, str], ...] = (
        ("empty", IS_EMPTY),
        ("bad_json", IS_INVALID_JSON),
    )

    def screen(self, payloads_df: DataFrame) -> DataFrame:
        """Validate each delivery. Requires no shuffle and supports streaming DataFrames."""
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in self.reasons
        )
        return evaluate_once(payloads_df, "content", self.content).selectExpr(
            "seq",
            "landed_at",
            *self.request,
            "content",
            f"CASE WHEN content IS NOT NULL THEN NULL {when_clauses} ELSE 'bad_shape' END AS reason",
            "CASE WHEN content IS NULL THEN payload END AS payload",
        )

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return all accepted deliveries, including duplicates."""
        accepted_df = validated_df.filter("content IS NOT NULL").drop(
            "reason", "payload"
        )
        return conform_types(accepted_df)

    def snapshots(self, validated_df: DataFrame) -> DataFrame:
        """Return accepted payloads deduplicated by ``seq``, including superseded versions."""
        return self.accepted(validated_df).dropDuplicates(["seq"])

    def newest(self, validated_df: DataFrame) -> DataFrame:
        """Return the latest accepted payload per request, ignoring any later rejected ones."""
        return latest_per_key(self.accepted(validated_df), self.request)

    def worth_keeping(
        self, validated_df: DataFrame, *, superseded: bool = False
    ) -> DataFrame:
        """Deduplicate in one shuffle to rejects plus ``newest`` (``snapshots`` if ``superseded``)."""
        dedup_key_sql = "seq" if superseded else "if(content IS NULL, seq, NULL)"
        keyed_df = validated_df.selectExpr("*", f"{dedup_key_sql} AS own_seq")
        return latest_per_key(keyed_df, [*self.request, "own_seq"]).drop("own_seq")

    def rejects(self, validated_df: DataFrame) -> DataFrame:
        """Return rejected deliveries in the quarantine table's schema."""
        map_args = ", ".join(f"'{name}', string({name})" for name in self.request)
        feed_sql = f"'{self.table}' AS feed"
        request_sql = f"map({map_args}) AS request"
        rejected_df = validated_df.filter("content IS NULL")
        return rejected_df.selectExpr(
            feed_sql, "seq", "landed_at", request_sql, "payload", "reason"
        )


def explode_numbered_entries(
    payloads_df: DataFrame, keep_cols: Sequence[str], entries_sql: str = "content"
) -> DataFrame:
    """Explode each payload's array into rows of ``keep_cols``, 1-based ``entry_no`` and ``entry``."""
    exploded_df = payloads_df.selectExpr(
        *keep_cols, f"posexplode({entries_sql}) AS (place, entry)"
    )
    return exploded_df.selectExpr(*keep_cols, "place + 1 AS entry_no", "entry")
