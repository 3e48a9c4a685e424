"""Fantasy-football analytics on Spark: builds player valuations and boards from landed feeds."""

from hashmark.errors import MissingDataError, RejectedInputError, SchemaError
from hashmark.session import build_session
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store, Table

__all__ = [
    "Landing",
    "MissingDataError",
    "RejectedInputError",
    "SchemaError",
    "Store",
    "Table",
    "build_session",
]
