"""Business constants shared across analyses and used as default job arguments."""

from datetime import date

# As-of date and window length for weekly reports.
AS_OF_DATE = date(2025, 4, 1)
WEEK_DAYS = 7

# As-of date for reports once all incoming batches have been ingested.
REFRESHED_AS_OF_DATE = date(2025, 4, 7)

# Days of history in a log, counting back from its as-of date.
LOG_DAYS = 30

# Models and backtests train on plays before this date and are evaluated on the rest.
HOLDOUT_START = date(2025, 3, 26)

# Happy songs are recommended to listeners whose share of sad plays exceeds MOOD_SHARE.
SAD = "Sad"
HAPPY = "Happy"
MOOD_SHARE = 0.3

# Night hours are a half-open range: start inclusive, end exclusive.
NIGHT_HOURS = (0, 5)
NIGHT_RATIO = 0.3

# The loyalty threshold is max(MIN_LOYALTY_THRESHOLD, median score * LOYALTY_FACTOR).
MIN_LOYALTY_THRESHOLD = 0.33
LOYALTY_FACTOR = 1.1

# Maximum gap between the start times of consecutive plays in the same session.
SESSION_GAP_SEC = 1800

# Short-play threshold: no full song is shorter than this.
SHORT_PLAY_SEC = 120

# The catalog columns that classify a song.
DIMENSIONS = ("genre", "mood")

SEED = 42
