"""Default business rule parameters shared by all jobs and reports."""

# Maximum inactivity gap between consecutive actions in a session.
GAP_SECONDS = 300

# User-initiated event types. All others are background events.
USER_ACTIONS = ("a", "b", "c")

# Maximum number of days after its event date that a late event is still accepted.
LOOKBACK_DAYS = 5
