"""Run the built-in queries and their DuckDB reference SQL against one landing directory."""

from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from hashmark.plans import statements
from hashmark.plans.catalog import discover_queries
from tests.support.compare import connect_duckdb

QUERIES = discover_queries()
STATEMENTS = statements.load(statements.SQL_DIR)


class QueryRunner:
    """Runs each query at most once, in the background."""

    def __init__(
        self, spark: SparkSession, kind: str, folder: str, pool: ThreadPoolExecutor
    ):
        self.kind, self.folder = kind, folder
        self._spark, self._pool = spark, pool
        self._results: dict[str, Future] = {}

    def start(self, query_name: str) -> Future:
        if query_name not in self._results:
            self._results[query_name] = self._pool.submit(
                lambda: QUERIES[query_name](self._spark, self.folder).toArrow()
            )
        return self._results[query_name]

    def result(self, query_name: str) -> pa.Table:
        table = self.start(query_name).result()
        assert (
            table.num_rows or self.kind == "empty"
        ), "a comparison of no rows proves nothing"
        return table

    def stated(self, statement: str) -> pa.Table:
        return (
            connect_duckdb(self.folder)
            .sql(statements.expand_statement(statement, STATEMENTS))
            .to_arrow_table()
        )

    def frames(
        self, query_name: str, statement: str
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return a query's result and its input, computed in DuckDB, for a brute-force check."""
        return self.result(query_name).to_pandas(), self.stated(statement).to_pandas()
