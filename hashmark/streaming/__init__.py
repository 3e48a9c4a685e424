"""Structured Streaming jobs that incrementally update stored tables as files land.

Corrections can arrive years late, so no job uses a watermark or drops late data. Versions are
ordered by ``seq``, never by arrival time, and batch processing is idempotent. Checkpoints are kept
in the store, so a job can be stopped and restarted at any point.

Each ``maintain_...`` function takes a ``LandingStreamSource`` and a store, starts its query and
returns it. A stored table must have a single writer, so each query has its own intermediate and
quarantine tables, and all queries can run concurrently against one store.
"""
