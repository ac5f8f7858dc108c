"""Record schemas of the inputs and decoded events.

Schemas are explicit and never inferred.  The post schema is recursive (a post
can carry the post it retweets or quotes), which Spark types cannot express, so
``post_schema(depth)`` unrolls it: nested posts are typed ``depth`` levels deep
and the next level is kept as raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, FL = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ------------------------------------------------------------------ post model

USER = _struct(
    ("id", L), ("id_str", S), ("name", S), ("screen_name", S), ("location", S), ("url", S),
    ("description", S), ("translator_type", S), ("protected", B), ("verified", B),
    ("followers_count", L), ("friends_count", L), ("listed_count", L), ("favourites_count", L),
    ("statuses_count", L), ("created_at", S), ("utc_offset", S), ("time_zone", S),
    ("geo_enabled", S), ("lang", S), ("contributors_enabled", B), ("is_translator", B),
    ("profile_background_color", S), ("profile_background_image_url", S),
    ("profile_background_image_url_https", S), ("profile_background_tile", B),
    ("profile_link_color", S), ("profile_sidebar_border_color", S),
    ("profile_sidebar_fill_color", S), ("profile_text_color", S),
    ("profile_use_background_image", B), ("profile_image_url", S), ("profile_image_url_https", S),
    ("profile_banner_url", S), ("default_profile", B), ("default_profile_image", B),
    ("following", S), ("follow_request_sent", S), ("notifications", S),
    ("withheld_in_countries", T.ArrayType(S)),
)
BOUNDING_BOX = _struct(("type", S), ("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(FL)))))
ATTRIBUTES = _struct(("id", L))
PLACE = _struct(
    ("id", S), ("url", S), ("place_type", S), ("name", S), ("full_name", S),
    ("country_code", S), ("country", S), ("bounding_box", BOUNDING_BOX), ("attributes", ATTRIBUTES),
)
INDICES = T.ArrayType(I)
META_DATA = _struct(("text", S), ("indices", INDICES))
TWEET_URL = _struct(("url", S), ("expanded_url", S), ("display_url", S), ("indices", INDICES))
USER_MENTION = _struct(("screen_name", S), ("name", S), ("id", L), ("id_str", S), ("indices", INDICES))
MEASURES = _struct(("w", I), ("h", I), ("resize", S))
VARIANT = _struct(("bitrate", I), ("content_type", S), ("url", S))
VIDEO_INFO = _struct(("aspect_ratio", T.ArrayType(I)), ("duration_millis", L), ("variants", T.ArrayType(VARIANT)))
MEDIA = _struct(
    ("id", L), ("id_str", S), ("media_url", S), ("media_url_https", S), ("indices", INDICES),
    ("additional_media_info", _struct(("monetizable", B))), ("url", S), ("expanded_url", S),
    ("display_url", S), ("type", S), ("sizes", T.MapType(S, MEASURES)), ("video_info", VIDEO_INFO),
    ("source_status_id", L), ("source_status_id_str", S), ("source_user_id", L),
    ("source_user_id_str", S), ("description", S),
)
ENTITY = _struct(
    ("hashtags", T.ArrayType(META_DATA)), ("urls", T.ArrayType(TWEET_URL)),
    ("user_mentions", T.ArrayType(USER_MENTION)), ("symbols", T.ArrayType(META_DATA)),
    ("media", T.ArrayType(MEDIA)),
)
EXTENDED_ENTITY = _struct(("media", T.ArrayType(MEDIA)))
EXTENDED_TWEET = _struct(
    ("full_text", S), ("display_text_range", INDICES), ("entities", ENTITY), ("extended_entities", EXTENDED_ENTITY),
)
QUOTED_STATUS_PERMALINK = _struct(("url", S), ("expanded", S), ("display", S))
SCOPE = _struct(("followers", B))

# Nested posts are typed to this depth by default.  A quote inside a retweet is
# depth 2, the deepest shape the post feed produces.
DEFAULT_POST_DEPTH = 2


def post_schema(depth: int = DEFAULT_POST_DEPTH) -> T.StructType:
    """Post record with nested posts typed ``depth`` levels deep.

    At depth 0 ``retweeted_status`` and ``quoted_status`` are STRING, which
    keeps whatever they hold as raw JSON text.  ``retweet_count`` is BIGINT
    (a count, not a flag).
    """
    nested: T.DataType = S if depth <= 0 else post_schema(depth - 1)
    return _struct(
        ("created_at", S), ("id", L), ("id_str", S), ("text", S), ("display_text_range", INDICES),
        ("source", S), ("truncated", B), ("in_reply_to_status_id", L), ("in_reply_to_status_id_str", S),
        ("in_reply_to_user_id", L), ("in_reply_to_user_id_str", S), ("in_reply_to_screen_name", S),
        ("user", USER), ("geo", S), ("coordinates", S), ("place", PLACE), ("contributors", S),
        ("retweeted_status", nested), ("quoted_status_id", L), ("quoted_status_id_str", S),
        ("quoted_status", nested), ("quoted_status_permalink", QUOTED_STATUS_PERMALINK),
        ("is_quote_status", B), ("extended_tweet", EXTENDED_TWEET), ("quote_count", L),
        ("reply_count", L), ("retweet_count", L), ("favorite_count", L), ("entities", ENTITY),
        ("extended_entities", EXTENDED_ENTITY), ("favorited", B), ("retweeted", B),
        ("possibly_sensitive", B), ("scopes", SCOPE), ("filter_level", S), ("lang", S),
        ("timestamp_ms", S),
    )

