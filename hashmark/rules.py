"""Default league rules, used when the caller or league does not specify its own."""

from collections.abc import Collection
from types import MappingProxyType

# Half-PPR scoring: points per unit of each scored stat.
HALF_PPR = MappingProxyType(
    {
        "pass_yds": 0.04,
        "pass_tds": 4.0,
        "pass_ints": -2.0,
        "rush_yds": 0.1,
        "rush_tds": 6.0,
        "rec_rec": 0.5,
        "rec_yds": 0.1,
        "rec_tds": 6.0,
        "fumbles_lost": -2.0,
    }
)
STATS = tuple(HALF_PPR)

# Starters per team at each position, and teams per league.
DEFAULT_STARTERS = MappingProxyType({"QB": 1, "RB": 2, "WR": 2, "TE": 1})
DEFAULT_TEAMS = 12
STARTING_POSITIONS = tuple(DEFAULT_STARTERS)

REGULAR_WEEKS = tuple(range(1, 19))

# Row limit for top-N boards, and the positions excluded from draft boards.
BOARD_LENGTH = 150
UNDRAFTED_POSITIONS = ("DB", "DL", "LB", "P")

# Tier assigned to players who are not above replacement level.
UNRANKED_TIER = 99


def resolve_weeks(weeks: Collection[int] | None) -> Collection[int]:
    """Return ``weeks``, or the regular-season weeks if None. An empty list is returned as is."""
    return REGULAR_WEEKS if weeks is None else weeks
