"""Site constants and crawl dimensions.

The values here describe the statistics site whose pages are landed: its host,
the size of a results page, the leaderboard filter dimensions and the markers
of a bot-challenge page. They are plain data so every job agrees on them.
"""

from __future__ import annotations

# Host that relative links on landed pages are resolved against.
SITE = "https://www.arena-stats.test"

# Matches per results listing page; offsets advance by this much.
PAGE_SIZE = 100

# Leaderboard grid dimensions, in crawl order. An empty string is the site's
# "no filter" value; it is stored as all / all / both / All.
FIRST_YEAR = 2012
LAST_YEAR = 2026
MATCH_TYPES = ["", "Majors", "BigEvents", "MvpEvents", "Lan", "Online"]
MAPS = [
    "",
    "de_ancient",
    "de_anubis",
    "de_dust2",
    "de_inferno",
    "de_mirage",
    "de_nuke",
    "de_overpass",
    "de_cache",
    "de_cobblestone",
    "de_season",
    "de_train",
    "de_tuscan",
    "de_vertigo",
]
CS_VERSIONS = ["", "CS2", "CSGO"]
RANKING_FILTERS = ["All"]

# Lower-case markers of a bot-challenge page, checked in this order within the
# first CHALLENGE_SCAN characters of the page.
CHALLENGE_MARKERS = [
    "just a moment",
    "cf-challenge",
    "challenge-running",
    "verify you are human",
    "ddos protection by cloudflare",
]
CHALLENGE_SCAN = 3000

# A results page that holds none of these strings has no listing on it.
RESULTS_CONTENT_MARKERS = ["result-con", "results-sublist", "results-holder"]

# Stage names found in a match banner when there is no stage link.
STAGE_PATTERN = r"(Quarter|Semi|Grand\s*Final|Final|Group\s*Stage|Play[- ]?[Oo]ff)"

# "Best of N" in the veto box or page text gives the series format boN.
FORMAT_PATTERN = r"[Bb]est\s+of\s+(\d)"

# Substrings that mark a leaderboard link as a filter link.
FILTER_LINK_KEYWORDS = ["rankingFilter", "startDate", "endDate", "maps", "event", "game", "matchType"]
