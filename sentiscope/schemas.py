"""Declared schemas of every input and stored layout. Nothing is inferred."""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTENDED = _struct(("full_text", S))
POINT = _struct(("coordinates", T.ArrayType(D)))

# A social status as the posting service delivers it (nested).
STATUS = _struct(
    ("id", L),
    ("created_at", TS),
    ("received_at", TS),
    ("lang", S),
    ("text", S),
    ("extended_tweet", EXTENDED),
    ("retweeted_status", _struct(("text", S), ("extended_tweet", EXTENDED))),
    ("user", _struct(("id", L), ("screen_name", S), ("location", S), ("geo_enabled", B))),
    ("geo", POINT),
    ("coordinates", POINT),
    ("place", _struct(("full_name", S))),
)

# One raw line of the envelope feed: "tag TAB text TAB date".
FEED_LINE = _struct(("value", S), ("arrived_at", TS))

# Scored posts as the two archive layouts store them.
COMPACT_ROW = _struct(("batch_dir", S), ("score", D), ("text", S))
WIDE_ROW = _struct(("batch_dir", S), ("tag", S), ("text", S), ("score", D), ("ingest_date", S))

# Headerless CSV files of the two layouts, positional.
COMPACT_CSV = _struct(("score", D), ("text", S))
WIDE_CSV = _struct(("tag", S), ("text", S), ("score", D), ("ingest_date", S))

LEXICON = _struct(("line_no", I), ("token", S), ("weight", I))
TOPICS = _struct(("rank", I), ("topic", S))
TREND_RESPONSE = _struct(
    ("response_id", L), ("place_id", L), ("fetched_at", TS),
    ("trends", T.ArrayType(_struct(("name", S)))),
)
FOLLOWED_ACCOUNT = _struct(("account_id", L), ("handle", S), ("followed_at", TS))
SEARCH_REQUEST = _struct(("request_id", L), ("requested_at", TS), ("session_id", S), ("query_str", S))

TABLES = {
    "statuses": STATUS,
    "feed_lines": FEED_LINE,
    "compact_archive": COMPACT_ROW,
    "wide_archive": WIDE_ROW,
    "lexicon": LEXICON,
    "topics": TOPICS,
    "trend_responses": TREND_RESPONSE,
    "followed_accounts": FOLLOWED_ACCOUNT,
    "search_requests": SEARCH_REQUEST,
}

# Typed search report: the k best and k worst matches and the match statistics.
POST_ENTRY = _struct(("score", D), ("text", S))
SEARCH_STATS = _struct(("score_sum", D), ("post_count", L), ("score_mean", D))
