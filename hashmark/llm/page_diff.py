"""Extract the main text of web pages by removing lines shared with their nearest neighbour."""

from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    lower,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)

from hashmark.llm.alignment import longest_common_subsequence
from hashmark.llm.batches import map_groups, make_text_udf
from hashmark.llm.corpus import disable_broadcast, materialize, sanitize_text
from hashmark.llm.page_lines import FURNITURE, PROSE, extract_page_lines
from hashmark.operators.joins import join_dimension
from hashmark.operators.ordering import (
    SLICE_COLUMN,
    add_running_aggregates,
    add_row_number_to_slices,
)

# Align each host's pages in runs of this size so that large hosts do not cause skew.
PAGES_PER_RUN = 128
# A neighbour sharing at least this percentage of a page's non-boilerplate text is a near-duplicate.
NEAR_DUPLICATE_PERCENT = 90

# Gap types between adjacent pages: versions of one page, near-duplicates at different paths,
# one contained in the other, or different. A gap of _CONTAINED or higher ends a duplicate group.
_VERSIONS, _ALIKE, _CONTAINED, _DIFFERENT = range(4)

_PAGE_KEY = ["page_id", "digest"]
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]+)(?::\d*)?([^?#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Strip the template from ``(page_id, url, html)`` pages.

    Each host's pages are sorted by path, and any number of consecutive duplicates or
    near-duplicates form one group. Each page is paired with the nearest page outside its group.
    Their lines are aligned by longest common subsequence, and shared lines are removed. Markup
    overrides the alignment: paragraphs marked as article text are kept even if the neighbour quotes
    them, and marked menus, adverts and comments are removed even if they differ on every page.
    Lines are shuffled to the alignment step as hashes rather than text.

    If all of a host's pages are near-duplicates, they are treated as short texts in a large
    template, and only pages with the same path or the same content count as duplicates.

    Returns one row per input row: ``page_id``, ``url``, the retained ``lines``, ``text`` (those
    lines joined by spaces), ``n_lines`` before filtering and ``n_shared_lines`` removed as shared.

    Null or empty HTML yields empty text. A page is filtered by markup alone if it has no usable URL
    or its host has no other pages apart from its duplicates. Ties between neighbours are broken by
    path and id. Duplicate rows are preserved. Rows with a null id and extra columns are dropped.
    """
    pages = pages.filter("page_id IS NOT NULL")
    parse_udf = make_text_udf(
        _parse_pages, "lines array<struct<text string, role byte>>"
    )
    parsed = pages.select(
        col("page_id").cast("long"),
        "url",
        xxhash64("html").alias("digest"),
        parse_udf(sanitize_text("html"))["lines"].alias("lines"),
    )
    hashed = materialize(_hash_page_lines(parsed))
    lookup = hashed.selectExpr(
        "page_id AS other_id", "digest AS other_digest", "path", "hashes"
    )
    candidates = join_dimension(
        _find_candidate_neighbours(materialize(_compute_gaps(hashed))),
        disable_broadcast(lookup),
        ["other_id", "other_digest"],
        "inner",
    ).drop("other_id", "other_digest")
    shared_lines = map_groups(
        hashed.drop("host", "path").unionByName(candidates, allowMissingColumns=True),
        _PAGE_KEY,
        [asc_nulls_first("rank")],
        _find_shared_lines,
        "page_id long, digest long, shared array<boolean>, n_shared_lines int",
    )
    content_expr = f"transform(lines, line -> if(line.role = {FURNITURE}, NULL, line.text)) AS content"
    return (
        parsed.selectExpr("page_id", "url", "digest", content_expr)
        .join(
            disable_broadcast(materialize(shared_lines)), ["page_id", "digest"], "left"
        )
        .selectExpr(
            "page_id",
            "url",
            "array_compact(zip_with(content, coalesce(shared, array(false)),"
            " (line, gone) -> if(gone, NULL, line))) AS lines",
            "array_join(lines, ' ') AS text",
            "size(content) AS n_lines",
            "coalesce(n_shared_lines, 0) AS n_shared_lines",
        )
    )


def _parse_pages(pages: pa.Array) -> dict:
    return {"lines": [extract_page_lines(html) for html in pages.to_pylist()]}


def _hash_page_lines(parsed: DataFrame) -> DataFrame:
    """Return the host, path and line hashes of each distinct page that has a host and text."""
    page_struct = struct(
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        expr("transform(lines, line -> xxhash64(line.text))").alias("hashes"),
        expr(
            f"transform(lines, line -> if(line.role = {FURNITURE}, 0, length(line.text)))"
        ).alias("weights"),
        expr(f"transform(lines, line -> line.role = {PROSE})").alias("protected"),
    )
    return (
        parsed.select(*_PAGE_KEY, page_struct.alias("outline"))
        .groupBy(*_PAGE_KEY)
        .agg(F.max("outline").alias("outline"))
        .select(*_PAGE_KEY, "outline.*")
        .filter("host != '' AND size(hashes) > 0")
    )


def _compute_gaps(hashed: DataFrame) -> DataFrame:
    """Number each host's pages by path (``place``) and classify the gaps before and after each."""
    sort_keys = ["path", *_PAGE_KEY]
    paths = hashed.select("host", *sort_keys).repartitionByRange("host", *sort_keys)
    sliced = materialize(paths.withColumn(SLICE_COLUMN, spark_partition_id()))
    numbered = add_row_number_to_slices(
        sliced.withColumn("slice", col(SLICE_COLUMN)), ["host"], sort_keys, "place"
    )
    bounds = ", ".join(f"(place {sign} 1) DIV {PAGES_PER_RUN}" for sign in "-+")
    runs = numbered.selectExpr(
        *_PAGE_KEY, "slice", "place", f"explode(sequence({bounds})) AS run"
    )
    return map_groups(
        hashed.drop("protected").join(disable_broadcast(runs), _PAGE_KEY),
        ["host", "run"],
        ["place"],
        _classify_gaps_in_run,
        "page_id long, digest long, host string, path string, slice int, place long,"
        " gap_before int, gap_after int",
    ).withColumnRenamed("slice", SLICE_COLUMN)


def _classify_gaps_in_run(rows: Iterator[dict]) -> Iterator[dict]:
    """Classify the gaps in one run. ``rows`` also includes the adjacent page on each side."""
    pages = list(rows)
    gaps = [_DIFFERENT, *(_classify_gap(*pair) for pair in pairwise(pages)), _DIFFERENT]
    for page, (before, after) in zip(pages, pairwise(gaps), strict=True):
        if page["place"] // PAGES_PER_RUN == page["run"]:
            yield page | {"gap_before": before, "gap_after": after}


def _classify_gap(left: dict, right: dict) -> int:
    if left["page_id"] == right["page_id"]:
        return _VERSIONS
    pairs = longest_common_subsequence(left["hashes"], right["hashes"])
    weights = [
        (sum(page["weights"][pair[side]] for pair in pairs), sum(page["weights"]))
        for side, page in enumerate((left, right))
    ]
    is_contained = [
        100 * common >= NEAR_DUPLICATE_PERCENT * total for common, total in weights
    ]
    if not all(is_contained):
        return _CONTAINED if any(is_contained) else _DIFFERENT
    same_content = all(common == total for common, total in weights)
    return _VERSIONS if same_content or left["path"] == right["path"] else _ALIKE


def _find_candidate_neighbours(gaps: DataFrame) -> DataFrame:
    """Find each page's candidate neighbours: the first page past each gap type on either side.

    All pages in a duplicate group share the same candidates and measure distance from the group's
    first path (``origin``). Gaps within a group are used only if the host has no page outside it.
    """
    gap_types = (_ALIKE, _CONTAINED, _DIFFERENT)
    page = "struct(place, page_id AS other_id, digest AS other_digest)"
    first_path = f"if(gap_before >= {_CONTAINED}, path, NULL)"
    before = {
        f"before_{gap}": ("max", f"if(gap_after >= {gap}, {page}, NULL)")
        for gap in gap_types
    }
    after = {
        f"after_{gap}": ("min", f"if(gap_before >= {gap}, {page}, NULL)")
        for gap in gap_types
    }
    with_neighbours = add_running_aggregates(
        gaps,
        ["host"],
        "place",
        before=before | {"origin": ("max", first_path)},
        after=after,
    )
    in_group, out_of_group, different = (
        f"before_{gap}, after_{gap}" for gap in gap_types
    )
    candidates = f"if(coalesce({out_of_group}) IS NULL, array({in_group}), array({out_of_group}, {different}))"
    return with_neighbours.selectExpr(
        *_PAGE_KEY,
        f"coalesce({first_path}, origin) AS origin",
        f"posexplode(array_distinct(array_compact({candidates}))) AS (rank, other)",
    ).select(*_PAGE_KEY, "origin", "rank", "other.other_id", "other.other_digest")


def _find_shared_lines(rows: Iterator[dict]) -> Iterator[dict]:
    """Flag the lines shared with a neighbour. ``rows`` is the page followed by its candidates."""
    page, *neighbours = rows
    if template_indices := _find_template_lines(page, neighbours):
        yield {
            "page_id": page["page_id"],
            "digest": page["digest"],
            "shared": [i in template_indices for i in range(len(page["hashes"]))],
            "n_shared_lines": len(template_indices),
        }


def _find_template_lines(page: dict, neighbours: list[dict]) -> set[int]:
    """Return the indices of unprotected lines shared with the nearest non-duplicate neighbour.

    If every neighbour is a near-duplicate, as with short text in a large template, use the least
    similar one, provided it does not match all of the page's content.
    """

    def distance_key(neighbour: dict) -> tuple[int, int]:
        return (
            -len(commonprefix([neighbour["origin"], neighbour["path"]])),
            neighbour["rank"],
        )

    total_weight = min_overlap = sum(page["weights"])
    shared_indices = []
    for neighbour in sorted(neighbours, key=distance_key):
        matches = [
            i
            for i, _ in longest_common_subsequence(page["hashes"], neighbour["hashes"])
        ]
        overlap = sum(page["weights"][i] for i in matches)
        if overlap < min_overlap:
            min_overlap, shared_indices = overlap, matches
        if 100 * overlap < NEAR_DUPLICATE_PERCENT * total_weight:
            break
    return {i for i in shared_indices if not page["protected"][i]}
