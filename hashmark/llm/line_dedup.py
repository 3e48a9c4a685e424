"""Line-level deduplication: remove blocks of lines copied from an earlier document."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hashmark.llm.alignment import common_blocks, index_line_positions
from hashmark.llm.batches import map_groups
from hashmark.llm.corpus import (
    drop_null_ids,
    disable_broadcast,
    materialize,
    select_texts,
    sanitize_text,
)
from hashmark.operators.joins import join_dimension

RARE_LINE_COUNT = 20
MIN_BLOCK_CHARS = 100

_WHITE_SPACE = " \t\x0b\x0c\r"
_BLOCK_SCHEMA = "struct<first_line int, last_line int, source_id long>"
_SPAN_KEY = ("doc_id", "digest", "stretch")


def deduplicate_lines(
    docs: DataFrame,
    *,
    rare_count: int = RARE_LINE_COUNT,
    min_block_chars: int = MIN_BLOCK_CHARS,
) -> DataFrame:
    """Align each document with the earlier documents it overlaps, and remove the shared blocks.

    Earlier means a lower ``doc_id``. Lines are trimmed before comparison, and blank lines are
    skipped. A line that occurs at most ``rare_count`` times pairs a document with the first document
    containing it. That misses blocks of frequent lines, and of lines that first occurred separately.
    These are paired the same way using every minimal run of lines that forms a block, and full
    copies using a document hash. Each copied block is therefore compared with the first document
    containing it, and a duplicate group of any size yields one pair per copy.

    Each pair is aligned by patience diff, in multiple passes if blocks were moved or repeated. A
    candidate is a source if it is the first to share some line within a block that has at least
    ``min_block_chars`` characters or spans the whole document. All blocks aligned with a source are
    removed, however short, while an isolated heading shared by unrelated texts is kept. Alignment
    can miss a source only if it repeats every line of that block. Comparisons always use the
    original text, not the deduplicated text.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_removed_lines``, and the ``removed`` blocks, each with its zero-based first and last line and
    the ``source_id`` it matched.

    Nothing is removed from null or blank texts. Rows with the same id are not compared, so a
    duplicate row yields its result twice. Rows with a null id and all other columns are dropped.
    """
    texts = select_texts(docs)
    joined, removals = _with_removals(texts, rare_count, min_block_chars)
    return joined.select(
        "doc_id",
        _remaining_text(removals).alias("text"),
        expr(r"if(text = '', 0L, size(split(text, '\n')))").alias("n_lines"),
        coalesce(removals["n_removed"], lit(0)).alias("n_removed_lines"),
        coalesce(removals["blocks"], array().cast(f"array<{_BLOCK_SCHEMA}>")).alias(
            "removed"
        ),
    )


def drop_copied_lines(
    docs: DataFrame,
    *,
    rare_count: int = RARE_LINE_COUNT,
    min_block_chars: int = MIN_BLOCK_CHARS,
) -> DataFrame:
    """Remove copied lines as in ``deduplicate_lines``, preserving all input columns.

    Fully duplicated documents are dropped. Documents with no removals are unchanged, even if their
    text is null.
    """
    joined, removals = _with_removals(drop_null_ids(docs), rare_count, min_block_chars)
    retained_docs = joined.filter(~removals["whole"].eqNullSafe(True))
    return retained_docs.withColumn("text", _remaining_text(removals)).drop(removals)


def _with_removals(
    docs: DataFrame, rare_count: int, min_chars: int
) -> tuple[DataFrame, Column]:
    """Return the documents left-joined to their removals, and the (mostly null) removals column."""
    if min_chars < 1:
        raise ValueError("A block needs at least one character")
    hashed_docs = materialize(_hash_lines(select_texts(docs)))
    pairs = materialize(_find_overlapping_pairs(hashed_docs, rare_count, min_chars))
    targets = hashed_docs.join(pairs, "doc_id", "left_semi")
    sources = hashed_docs.selectExpr("doc_id AS source_id", "digest", "hashes")
    candidate_sources = join_dimension(pairs, sources, ["source_id"], "inner")
    dedup_results = map_groups(
        targets.unionByName(candidate_sources, allowMissingColumns=True),
        ["doc_id"],
        [asc_nulls_first("source_id"), "digest"],
        partial(_deduplicate_document, min_chars),
        f"doc_id long, digest long, gone array<boolean>, n_removed long, whole boolean,"
        f" blocks array<{_BLOCK_SCHEMA}>",
    )
    removals_df = disable_broadcast(
        materialize(dedup_results).select(struct("*").alias("cuts"))
    )
    removals = removals_df["cuts"]
    join_condition = (col("doc_id") == removals["doc_id"]) & (
        xxhash64(sanitize_text()) == removals["digest"]
    )
    return docs.join(removals_df, join_condition, "left"), removals


def _remaining_text(removals: Column) -> Column:
    lines = zip_with(
        split("text", "\n"),
        removals["gone"],
        lambda line, removed: when(~removed.eqNullSafe(True), line),
    )
    return when(removals.isNull(), col("text")).otherwise(concat_ws("\n", lines))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the hashes, lengths and line numbers of each text's non-blank lines."""
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    line_structs = transform(
        trimmed,
        lambda line, number: struct(
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            number.alias("number"),
        ),
    )
    with_lines = texts.withColumn(
        "lines", F.filter(line_structs, lambda line: line["chars"] > 0)
    )
    array_columns = [
        "lines.hash AS hashes",
        "lines.chars AS chars",
        "lines.number AS numbers",
    ]
    return with_lines.selectExpr("doc_id", "xxhash64(text) AS digest", *array_columns)


def _with_first_occurrence(rows: DataFrame) -> DataFrame:
    """Keep rows with a duplicate ``hash``, adding its count ``n`` and lowest id as ``source_id``."""
    occurrences = rows.groupBy("hash").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("n")
    )
    return join_dimension(rows, occurrences.filter("n > 1"), ["hash"], "inner")


def _find_overlapping_pairs(
    hashed_docs: DataFrame, rare_count: int, min_chars: int
) -> DataFrame:
    lines = materialize(_find_recurring_lines(hashed_docs, min_chars))
    line_matches = lines.filter(f"n <= {rare_count:d} OR chars >= {min_chars:d}")
    doc_hashes = hashed_docs.filter("size(hashes) > 0").selectExpr(
        "doc_id", "xxhash64(hashes) AS hash"
    )
    block_matches = _with_first_occurrence(
        _hash_shortest_blocks(lines, min_chars).union(doc_hashes)
    )
    pair_cols = ["doc_id", "source_id"]
    return (
        line_matches.select(*pair_cols)
        .union(block_matches.select(*pair_cols))
        .filter("source_id < doc_id")
        .distinct()
    )


def _find_recurring_lines(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return recurring lines whose contiguous span (``stretch``) is long enough to hold a block."""
    lines = hashed_docs.selectExpr(
        "doc_id", "digest", "posexplode(arrays_zip(hashes, chars)) AS (place, line)"
    ).selectExpr(
        "doc_id", "digest", "place", "line.hashes AS hash", "line.chars AS chars"
    )
    doc_window = Window.partitionBy("doc_id", "digest").orderBy("place")
    return (
        _with_first_occurrence(lines)
        .repartition("doc_id", "digest")
        .distinct()
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .withColumn("end_char", F.sum("chars").over(doc_window))
        .withColumn(
            "stretch_chars", F.sum("chars").over(Window.partitionBy(*_SPAN_KEY))
        )
        .filter(f"stretch_chars >= {min_chars:d}")
        .drop("place", "stretch_chars")
    )


def _hash_shortest_blocks(lines: DataFrame, min_chars: int) -> DataFrame:
    """Hash the shortest multi-line blocks that start or end at each line.

    Together with the single-line blocks, these cover every longer block.
    """
    span_window = Window.partitionBy(*_SPAN_KEY)
    frames = (
        span_window.orderBy(col("end_char") - col("chars")).rangeBetween(
            0, min_chars - 1
        ),
        span_window.orderBy("end_char").rangeBetween(1 - min_chars, 0),
    )
    hashes = (
        when(
            (F.sum("chars").over(frame) >= min_chars) & (col("chars") < min_chars),
            xxhash64(collect_list("hash").over(frame)),
        )
        for frame in frames
    )
    blocks = lines.select("doc_id", array(*hashes).alias("hashes"))
    return blocks.selectExpr("doc_id", "explode(array_compact(hashes)) AS hash")


class _IndexedText:
    """A text with a prebuilt line index, so alignment cost scales with the size of the overlap."""

    def __init__(self, hashed_doc: dict, min_chars: int):
        self.outline = hashed_doc
        self.blocks = []
        self.gone = [False] * (max(hashed_doc["numbers"], default=-1) + 1)
        self._traced = set()
        self._min_chars = min_chars
        self._places = index_line_positions(hashed_doc["hashes"])

    def cut(self, source: dict) -> None:
        """Remove all blocks shared with a candidate if a large block confirms it as a source."""
        align = partial(common_blocks, self.outline["hashes"], source["hashes"])
        spans = self._shared_stretches(source["hashes"])
        n_attributed_before = len(self._traced)
        candidate_positions = [
            pos for span in filter(self._shows_source, spans) for pos in span
        ]
        for block in filter(self._shows_source, align(candidate_positions)):
            self._traced.update(block)
            self._delete(block, source["source_id"])
        if len(self._traced) > n_attributed_before:
            line_numbers = self.outline["numbers"]
            remaining = [
                pos
                for span in spans
                for pos in span
                if not self.gone[line_numbers[pos]]
            ]
            for block in align(remaining):
                self._delete(block, source["source_id"])

    def _delete(self, block: range, source_id: int) -> None:
        first, last = (self.outline["numbers"][pos] for pos in (block[0], block[-1]))
        self.gone[first : last + 1] = [True] * (last + 1 - first)
        self.blocks.append((first, last, source_id))

    def _shared_stretches(self, source_hashes: list[int]) -> list[list[int]]:
        """Group shared line positions into spans of lines that are also adjacent in the source."""
        hashes = self.outline["hashes"]
        adjacent_pairs = set(pairwise(source_hashes))
        spans = []
        for pos in sorted(
            pos for line in set(source_hashes) for pos in self._places.get(line, ())
        ):
            if pos == 0 or (hashes[pos - 1], hashes[pos]) not in adjacent_pairs:
                spans.append([])
            spans[-1].append(pos)
        return spans

    def _shows_source(self, positions: Sequence[int]) -> bool:
        """Return whether these lines form a large block not covered by earlier large blocks."""
        chars = self.outline["chars"]
        is_large = (
            len(positions) == len(chars)
            or sum(chars[pos] for pos in positions) >= self._min_chars
        )
        return is_large and not self._traced.issuperset(positions)


def _deduplicate_document(min_chars: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield one id's removals. ``rows`` holds its texts, then candidate sources, earliest first."""
    texts = {}
    for row in rows:
        if row["source_id"] is None:
            texts[row["digest"]] = _IndexedText(row, min_chars)
        else:
            for text in texts.values():
                text.cut(row)
    for digest, text in texts.items():
        if text.blocks:
            yield {
                "doc_id": text.outline["doc_id"],
                "digest": digest,
                "gone": text.gone,
                "n_removed": sum(text.gone),
                "whole": all(text.gone[number] for number in text.outline["numbers"]),
                "blocks": sorted(text.blocks),
            }
