"""Shared SQL predicates on library rows and API responses."""

UNFINISHED = "(completed = 0 AND broken = 0 AND endless = 0 AND selected = 0)"
COMPLETED = "(completed = 1 AND broken = 0 AND endless = 0)"
NEVER_PLAYED = "(playtime_forever = 0)"
PLAYED = "(playtime_forever > 0)"
RECENTLY_PLAYED = "(playtime_2weeks != 0)"

SUCCEEDED = "(http_status <=> 200)"
FAILED = f"(NOT {SUCCEEDED})"
THROTTLED = "(http_status <=> 429)"

# Responses are ordered by request time, not by ingestion time.
RESPONSE_SORT_KEY = "struct(fetched_at, response_id)"
