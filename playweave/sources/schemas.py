"""Schema definitions for all input tables."""

_PLAYS_SCHEMA = "user_id BIGINT, artist_id BIGINT, play_count BIGINT"
LINES_SCHEMA = "line_no BIGINT, line STRING"

TABLE_SCHEMAS = {
    "plays": _PLAYS_SCHEMA,
    "later_plays": _PLAYS_SCHEMA,
    "artists": "line_no BIGINT, artist_id BIGINT, artist_name STRING",
    "artist_aliases": "line_no BIGINT, bad_id BIGINT, good_id BIGINT",
    "play_lines": LINES_SCHEMA,
    "artist_lines": LINES_SCHEMA,
    "alias_lines": LINES_SCHEMA,
    "user_factors": "user_id BIGINT, model_rank INT, features ARRAY<FLOAT>",
    "artist_factors": "artist_id BIGINT, model_rank INT, features ARRAY<FLOAT>",
    "submissions": (
        "submission_id BIGINT, user_id BIGINT, artist_id BIGINT, artist_name STRING, "
        "played_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "rec_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP",
}
