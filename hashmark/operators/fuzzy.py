"""Fuzzy matching of misspelt market names to roster names.

Names are split into five segments. Two edits can affect at most two of them, so the three unchanged
segments serve as a blocking key. This finds every pair within an edit distance of two while
comparing only names that already share most of their characters.

Oversized buckets, such as those for a long and common surname, use a more expensive but much more
selective join key instead: the variants produced by deleting up to two characters.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.names import normalize_name
from hashmark.operators.joins import join_dimension
from hashmark.operators.picking import first_per_key
from hashmark.operators.shaping import cross_join_settings
from hashmark.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 5

# Maximum number of roster names compared with one market name per segment signature.
BUCKET_SIZE = 200

_BUCKET_KEYS = ["signature", "season"]
_EDIT_PATTERN_SCHEMA = "i int, j int, shift int, growth int"


def _enumerate_edit_patterns(length_deltas: tuple[int, ...]) -> list[dict]:
    """List all edit patterns where segments i and j each change length by one of ``length_deltas``.

    The text between them is offset by ``shift``. Adjacent segments have no text between them, so
    their patterns also cover two edits within one segment.
    """
    patterns = {
        (i, j, delta_i if j > i + 1 else 0, delta_i + delta_j)
        for i, j in combinations(range(NUM_SEGMENTS), 2)
        for delta_i, delta_j in product(length_deltas, repeat=2)
    }
    return [
        dict(zip(("i", "j", "shift", "growth"), pattern))
        for pattern in sorted(patterns)
    ]


def _build_segment_signatures(
    names: DataFrame, name_col: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Hash the original length and the unedited segments for each name and edit pattern."""
    original_length = f"(length({name_col}) - growth)"

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * {original_length} div {NUM_SEGMENTS})"

    prefix = f"left({name_col}, {offset_sql('i')})"
    middle = f"substr({name_col}, {offset_sql('i + 1')} + shift + 1, {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"right({name_col}, {original_length} - {offset_sql('j + 1')})"
    return cross_join_settings(
        names, _enumerate_edit_patterns(length_deltas), _EDIT_PATTERN_SCHEMA
    ).selectExpr(
        "season",
        name_col,
        f"xxhash64({original_length}, i, j, {prefix}, {middle}, {suffix}) AS signature",
    )


def _build_deletion_signatures(names: DataFrame, name_col: str) -> DataFrame:
    """Hash every variant of each name produced by deleting up to two characters."""

    def delete_char_sql(text_col: str, index_col: str) -> str:
        return f"overlay({text_col}, '', {index_col}, 1)"

    # Deleting at the index past the last character is a no-op.
    return (
        names.selectExpr("*", f"explode(sequence(1, length({name_col}) + 1)) AS later")
        .selectExpr("*", f"{delete_char_sql(name_col, 'later')} AS shorter")
        .selectExpr("*", "explode(sequence(1, later)) AS earlier")
        .selectExpr(
            "season",
            name_col,
            f"xxhash64({delete_char_sql('shorter', 'earlier')}) AS signature",
        )
    )


def _match_within_edit_distance(
    query_signatures: DataFrame, known_signatures: DataFrame
) -> DataFrame:
    # Force a sort-merge join: both sides are many times larger than the planner estimates, so
    # neither is safe to broadcast.
    candidates = query_signatures.join(known_signatures.hint("merge"), _BUCKET_KEYS)
    distance_sql = f"levenshtein(folded, known, {MAX_EDITS}) AS edits"
    return candidates.selectExpr("season", "folded", "known", distance_sql).filter(
        "edits >= 0"
    )


def find_similar_names(
    query_names: DataFrame, known_names: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all same-season pairs of ``folded`` and ``known`` names within two ``edits``."""
    query_signatures = _build_segment_signatures(query_names, "folded", (-1, 0, 1))
    known_signatures = _build_segment_signatures(known_names, "known", (0,))
    hot_buckets = materialize(
        known_signatures.groupBy(*_BUCKET_KEYS).count().filter(f"count > {bucket_size}")
    )
    if hot_buckets.isEmpty():
        return _match_within_edit_distance(
            query_signatures, known_signatures
        ).distinct()

    def rekey_hot_buckets(signatures: DataFrame, name_col: str) -> DataFrame:
        names = join_dimension(
            signatures, hot_buckets, _BUCKET_KEYS, "left_semi"
        ).select("season", name_col)
        return _build_deletion_signatures(names.distinct(), name_col)

    segment_matches = _match_within_edit_distance(
        query_signatures,
        join_dimension(known_signatures, hot_buckets, _BUCKET_KEYS, "left_anti"),
    )
    deletion_matches = _match_within_edit_distance(
        rekey_hot_buckets(query_signatures, "folded"),
        rekey_hot_buckets(known_signatures, "known"),
    )
    return segment_matches.union(deletion_matches).distinct()


def fuzzy_match_players(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find the closest player, if any, for each market name without an exact roster match.

    Candidates are ranked by edit distance between normalised names, then by earliest listing.
    ``tied`` counts the players at that distance; values above 1 are ambiguous and need review.
    """
    roster = materialize(
        crosswalk.filter("full_name IS NOT NULL").withColumn(
            "known", normalize_name("full_name")
        )
    )
    unmatched = materialize(
        entries.filter("full_name IS NOT NULL")
        .select("season", "full_name")
        .distinct()
        .join(
            roster.select("season", "full_name").distinct(),
            ["season", "full_name"],
            "left_anti",
        )
        .withColumn("folded", normalize_name("full_name"))
    )
    name_pairs = find_similar_names(
        unmatched.filter("folded != ''").select("season", "folded").distinct(),
        roster.filter("known != ''").select("season", "known").distinct(),
    )
    matches_by_distance = (
        name_pairs.join(roster, ["season", "known"])
        .groupBy("season", "folded", "edits")
        .agg(
            expr("min_by(sleeper_id, seq) AS player_id"),
            expr("min_by(full_name, seq) AS roster_name"),
            expr("int(count(DISTINCT sleeper_id)) AS tied"),
        )
    )
    best_matches = first_per_key(matches_by_distance, ["season", "folded"], ["edits"])
    return join_dimension(unmatched, best_matches, ["season", "folded"]).selectExpr(
        "season",
        "full_name",
        "player_id",
        "roster_name",
        "edits",
        "coalesce(tied, 0) AS tied",
    )
