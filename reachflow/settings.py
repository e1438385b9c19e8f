"""Constants shared by every job: timing, event names and column layouts."""

from pyspark.sql import types as T

# A tick is one micro-batch interval; a metric window covers four ticks and
# slides by one.
TICK_SECONDS = 90
WINDOW_SECONDS = 360
SLIDE_SECONDS = 90

# How many rows the dashboard lists and feed pages show.
PAGE_SIZE = 20

# Event type names exactly as producers send them (case-sensitive).
CREATE_USER = "create-user"
PHOTO_UPLOAD = "photo-upload"
FOLLOW = "follow"
UNFOLLOW = "unfollow"
LIKE = "like"
COMMENT = "comment"
EVENT_TYPES = (CREATE_USER, PHOTO_UPLOAD, FOLLOW, UNFOLLOW, LIKE, COMMENT)

# Text form of created_time / photo_id, read as UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# A message is identified by its broker coordinates; copies share them.
MESSAGE_KEY = ("msg_topic", "msg_partition", "msg_offset")
MESSAGE_COLUMNS = ("msg_topic", "msg_partition", "msg_offset", "msg_key", "arrival_time")

# Sparse payload of every event, all text as sent.
PAYLOAD_FIELDS = (
    "event",
    "created_time",
    "partition_date",
    "username",
    "full_name",
    "tags",
    "photo_link",
    "latitude",
    "longitude",
    "follower_username",
    "followed_username",
    "photo_id",
    "text",
)

# Fields each event type carries on the wire, besides event, created_time and
# partition_date.
FIELDS_BY_TYPE = {
    CREATE_USER: ("username", "full_name"),
    PHOTO_UPLOAD: ("username", "tags", "photo_link", "latitude", "longitude"),
    FOLLOW: ("follower_username", "followed_username"),
    UNFOLLOW: ("follower_username", "followed_username"),
    LIKE: ("follower_username", "followed_username", "photo_id"),
    COMMENT: ("follower_username", "followed_username", "photo_id", "text"),
}

PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

COMMENT_TYPE = T.StructType(
    [T.StructField("commenter", T.StringType()), T.StructField("text", T.StringType())]
)
COMMENTS_TYPE = T.ArrayType(COMMENT_TYPE)
LIKES_TYPE = T.ArrayType(T.StringType())

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("msg_topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
)

POST_COLUMNS = (
    "username",
    "photo_id",
    "g_comments",
    "g_likes",
    "g_tags",
    "latitude",
    "longitude",
    "photo_link",
)
TIMELINE_COLUMNS = (
    "timeline_username",
    "photo_id",
    "photo_username",
    "g_comments",
    "g_likes",
    "g_tags",
    "photo_latitude",
    "photo_link",
    "photo_longitude",
)
