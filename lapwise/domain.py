"""Domain constants: keys, events, limits and the column names derived from them."""

ROUND_KEY = (
    "season",
    "competition",
    "event",
    "instance_of_event_in_competition",
    "gender",
    "round",
)
RACE_KEY = (*ROUND_KEY, "race")

# Maps each field of an athlete's result to its header on result pages and in exported files.
RESULT_HEADERS = {
    "place": "Place",
    "start_pos": "Start Pos.",
    "bib": "#",
    "name": "Name",
    "athlete_id": "Athlete ID",
    "nationality": "Nation",
    "warn": "Warn.",
    "relay_team": "Relay Team",
    "results": "Results",
    "qual": "Qual.",
}
RESULT_FIELDS = tuple(RESULT_HEADERS)

# The page hierarchy of a results site, from the top down.
PAGE_KINDS = ("home", "season", "competition", "event", "round", "split")

# Maps each individual event to the number of split rows in a completed race.
EVENT_LAPS = {"500m": 5, "1000m": 9, "1500m": 14}
INDIVIDUAL_EVENTS = tuple(EVENT_LAPS)
ALL_EVENTS = "All"

# Events whose first split covers only half a lap.
HALF_LAP_EVENTS = ("500m", "1500m", "5000m", "5000mRelay")

# Qualification codes for athletes who advanced by place or by time.
ADVANCING_MARKS = ("Q", "q", "QA", "qA")

LAP_METRES = 111.12
MAX_LANES = 12
MAX_LAPS = 45
LANES = range(1, MAX_LANES + 1)

# A full lap of this many seconds or fewer is a timing error.
IMPLAUSIBLE_LAPTIME = 7.8

# The three per-lane metrics in a split row, and their column suffixes in the combined table.
POSITION = "position"
LAP_TIME = "lap_time"
ELAPSED_TIME = "elapsed_time"
METRIC_SUFFIXES = {
    POSITION: "position",
    LAP_TIME: "laptime",
    ELAPSED_TIME: "elapsedtime",
}
SPLIT_METRICS = tuple(METRIC_SUFFIXES)


def lane_column(lane: int, metric: str) -> str:
    """Return the splits table column name for ``metric`` of the athlete who started in ``lane``."""
    return f"start_pos_{lane}_{metric}"


def lap_column(lap: int, metric: str) -> str:
    """Return the combined table column name for an athlete's ``metric`` on ``lap``."""
    return f"lap_{lap}_{METRIC_SUFFIXES[metric]}"


LANE_COLUMNS = tuple(
    lane_column(lane, metric) for lane in LANES for metric in SPLIT_METRICS
)
LAP_COLUMNS = tuple(
    lap_column(lap, metric)
    for lap in range(1, MAX_LAPS + 1)
    for metric in SPLIT_METRICS
)

# Per-lap measure columns of the laptimes table.
LAP_MEASURES = ("laptime", "lap_start_position", "lap_end_position", "position_change")
