"""Fixed schemas of the chat export, applied on read.

Applying a schema on read skips inference, turns wrongly typed fields into
nulls instead of failing the job, and ignores fields the pipeline does not
use.
"""

from pyspark.sql import types as T

REACTION_TYPE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("users", T.ArrayType(T.StringType())),
    ]
)

# One element of a daily message file.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("client_msg_id", T.StringType()),
        T.StructField("parent_user_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("thread_ts", T.StringType()),
        T.StructField("reply_count", T.IntegerType()),
        T.StructField("reactions", T.ArrayType(REACTION_TYPE)),
    ]
)

# Extra message fields that real exports carry and the quality checks use.
MESSAGE_EXTRA_FIELDS = [
    T.StructField("bot_id", T.StringType()),
    T.StructField(
        "edited",
        T.StructType([T.StructField("user", T.StringType()), T.StructField("ts", T.StringType())]),
    ),
]

# Columns that describe the file a message came from rather than the message.
FILE_COLUMNS = ("channel_name", "file_name", "file_modified")

# One line of the member export, in export order.
USER_SCHEMA = T.StructType(
    [
        T.StructField("deleted", T.BooleanType()),
        T.StructField("id", T.StringType()),
        T.StructField("is_admin", T.BooleanType()),
        T.StructField("is_app_user", T.BooleanType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("is_email_confirmed", T.BooleanType()),
        T.StructField("is_invited_user", T.BooleanType()),
        T.StructField("is_owner", T.BooleanType()),
        T.StructField("is_primary_owner", T.BooleanType()),
        T.StructField("is_restricted", T.BooleanType()),
        T.StructField("is_ultra_restricted", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("real_name", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("tz_label", T.StringType()),
        T.StructField("tz_offset", T.IntegerType()),
        T.StructField("updated", T.LongType()),
    ]
)

USER_FIELDS = [f.name for f in USER_SCHEMA.fields]

# Member fields that the load drops: nested or per-workspace display settings.
USER_DROPPED_FIELDS = ("profile", "color", "who_can_share_contact_card", "team_id", "_corrupt_record")

# Topic subsets of the member table, each keyed by id.
USER_IDENTITY_FIELDS = ("name", "real_name")
USER_LOCATION_FIELDS = ("tz", "tz_label", "tz_offset")
USER_STATUS_FIELDS = (
    "deleted",
    "is_admin",
    "is_owner",
    "is_primary_owner",
    "is_restricted",
    "is_ultra_restricted",
    "is_bot",
    "is_email_confirmed",
)

# Output columns of the cleaned messages table.
MESSAGES_COLUMNS = (
    "client_msg_id",
    "parent_user_id",
    "text",
    "user",
    "ts",
    "thread_ts",
    "reply_count",
    "channel_name",
    "month",
)
ROOT_MESSAGES_COLUMNS = ("client_msg_id", "text", "user", "ts", "reply_count", "channel_name", "month")
REACTIONS_COLUMNS = ("client_msg_id", "msg_owner", "name", "channel_name", "msg_reactor", "month")
