"""Column names and explicit schemas shared by all jobs."""

PLAY = "play"
PURCHASE = "purchase"

RAW_LOG_COLUMNS = ("user_id", "game_name", "behavior", "value", "extra")
LOG_COLUMNS = ("user_id", "game_name", "behavior", "hours")

# Behavioural measures. These are the leading columns of every feature row, in this order.
MEASURES = (
    "total_play_hours",
    "average_play_hours",
    "max_play_hours",
    "unique_games_played",
    "games_purchased",
    "play_to_purchase_ratio",
)
COUNT_MEASURES = ("unique_games_played", "games_purchased")
TITLE_HOURS = "game_specific_hours"

PREDICTION_COLUMNS = ("assigned_cluster", "assigned_persona", "marketing_action_item")

# Timestamps are UTC timestamp_ntz values, so dates and hours never depend on the session time zone.
FEED_SCHEMA = """
    record_id bigint, user_id bigint, game_name string, behavior string, value string,
    logged_at timestamp_ntz, received_at timestamp_ntz
"""
RECORD_SCHEMA = """
    record_id bigint, user_id bigint, game_name string, behavior string, hours double,
    log_date date, received_date date
"""
REQUEST_SCHEMA = """
    request_id bigint, user_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, body string
"""
PROFILE_SCHEMA = """
    profile_id bigint, user_id bigint,
    total_play_hours double, average_play_hours double, max_play_hours double,
    unique_games_played bigint, games_purchased bigint, play_to_purchase_ratio double,
    game_specific_hours array<struct<game_name string, hours double>>
"""
LINE_SCHEMA = "file_name string, line_text string"
PERSONA_SCHEMA = "persona_code bigint, persona string, marketing_action string"
FRANCHISE_SCHEMA = "franchise string, title_pattern string"


def title_columns(n_titles: int) -> list[str]:
    """Return the per-title hours columns, numbered because titles are unsafe as column names."""
    return _numbered_columns("game", n_titles)


def feature_columns(n_titles: int) -> list[str]:
    """Return the feature column names: the measures, followed by the per-title hours."""
    return [*MEASURES, *title_columns(n_titles)]


def z_columns(n_features: int) -> list[str]:
    """Return the column names for features after skew correction and scaling."""
    return _numbered_columns("z", n_features)


def point_columns(n_components: int) -> list[str]:
    """Return the column names for coordinates in principal-component space."""
    return _numbered_columns("pc", n_components)


def _numbered_columns(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{index:02d}" for index in range(count)]
