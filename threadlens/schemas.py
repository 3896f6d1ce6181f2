"""Fixed schemas for the forum dump and the tables derived from it.

Reading raw JSON with inference costs an extra pass over the data and lets a
quoted epoch turn into null, so every reader in the package takes one of
these schemas instead.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 fields of one comment record, in dump order.
COMMENTS = StructType(
    [
        StructField("id", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", StringType()),
        StructField("subreddit", StringType()),
        StructField("subreddit_id", StringType()),
        StructField("link_id", StringType()),
        StructField("parent_id", StringType()),
        StructField("name", StringType()),
        StructField("ups", LongType()),
        StructField("downs", LongType()),
        StructField("score", LongType()),
        StructField("controversiality", LongType()),
        StructField("gilded", LongType()),
        StructField("archived", BooleanType()),
        StructField("score_hidden", BooleanType()),
        StructField("distinguished", StringType()),
        StructField("edited", StringType()),
        StructField("author_flair_css_class", StringType()),
        StructField("author_flair_text", StringType()),
        StructField("retrieved_on", LongType()),
        StructField("body", StringType()),
    ]
)

COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]

LINKS = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("subreddit", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", LongType()),
        StructField("title", StringType()),
        StructField("selftext", StringType()),
        StructField("url", StringType()),
        StructField("over_18", BooleanType()),
        StructField("score", LongType()),
    ]
)

# Headerless six-field export of the labelled short-text corpus.
SENTIMENT_CORPUS = StructType(
    [
        StructField("polarity", IntegerType()),
        StructField("id", LongType()),
        StructField("datetime", StringType()),
        StructField("query", StringType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
    ]
)

_S = StringType()
_L = LongType()
_D = DoubleType()
_T = TimestampType()

# One record per author: first comment, its direct replies, posting history.
USERS = StructType(
    [
        StructField("author", _S),
        StructField("first_post_id", _S),
        StructField("first_post_body", _S),
        StructField("first_post_subreddit", _S),
        StructField("first_post_ups", _L),
        StructField("first_post_downs", _L),
        StructField("first_post_link_id", _S),
        StructField("first_post_responses", ArrayType(_S)),
        StructField("first_post_response_ups", ArrayType(_L)),
        StructField("first_post_response_downs", ArrayType(_L)),
        StructField("first_post_total_responses", _L),
        StructField("first_post_avg_response_ups", _D),
        StructField("first_post_avg_response_downs", _D),
        StructField("parent_type", _S),
        StructField("first_post_datetime", _T),
        StructField("last_post_datetime", _T),
        StructField("post_ids", ArrayType(_S)),
        StructField("post_datetimes", ArrayType(_T)),
        StructField("subreddits", ArrayType(_S)),
        StructField("total_subreddits", _L),
        StructField("total_posts", _L),
    ]
)

USER_COLUMNS = [f.name for f in USERS.fields]

# The one-community form drops the three columns that describe communities.
COMMUNITY_USERS = StructType(
    [
        f
        for f in USERS.fields
        if f.name not in ("first_post_subreddit", "subreddits", "total_subreddits")
    ]
)

COMMUNITY_USER_COLUMNS = [f.name for f in COMMUNITY_USERS.fields]
