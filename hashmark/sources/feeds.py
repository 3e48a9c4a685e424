"""Registry of API response feeds, used by jobs that monitor all of them."""

from hashmark.sources.adp_feeds import ADP_FEED
from hashmark.sources.club_rosters import CLUB_ROSTER_FEED
from hashmark.sources.leagues import LEAGUE_FEED, MATCHUP_FEED, USER_FEED
from hashmark.sources.projections import PROJECTION_FEED

FEEDS = (
    ADP_FEED,
    PROJECTION_FEED,
    CLUB_ROSTER_FEED,
    LEAGUE_FEED,
    USER_FEED,
    MATCHUP_FEED,
)
