"""Fixed schemas of items, topic records and the layer tables.

Every field is nullable. Ids are 64-bit because item ids pass 2^31.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORY_ITEM = _struct(
    ("id", LongType()), ("type", StringType()), ("by", StringType()), ("time", LongType()),
    ("title", StringType()), ("url", StringType()), ("text", StringType()),
    ("score", IntegerType()), ("descendants", IntegerType()), ("kids", ArrayType(LongType())))

COMMENT_ITEM = _struct(
    ("id", LongType()), ("type", StringType()), ("by", StringType()), ("time", LongType()),
    ("text", StringType()), ("parent", LongType()), ("kids", ArrayType(LongType())),
    ("deleted", BooleanType()), ("dead", BooleanType()))

# The fields of stories and comments together.
ITEM = _struct(
    ("id", LongType()), ("type", StringType()), ("by", StringType()), ("time", LongType()),
    ("title", StringType()), ("url", StringType()), ("text", StringType()),
    ("score", IntegerType()), ("descendants", IntegerType()), ("parent", LongType()),
    ("kids", ArrayType(LongType())), ("deleted", BooleanType()), ("dead", BooleanType()))

# Records as a Kafka source delivers them.
MESSAGE = _struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
    ("timestampType", IntegerType()))

BRONZE_EXTRA = [("timestamp", StringType()), ("_ingested_at", TimestampType()),
                ("_batch_id", LongType()), ("_kafka_partition", IntegerType()),
                ("_kafka_offset", LongType())]

BRONZE_STORIES = StructType(STORY_ITEM.fields + _struct(*BRONZE_EXTRA).fields)
BRONZE_COMMENTS = StructType(COMMENT_ITEM.fields + _struct(*BRONZE_EXTRA).fields)

SILVER_STORIES = _struct(
    ("id", LongType()), ("author", StringType()), ("title", StringType()), ("url", StringType()),
    ("domain", StringType()), ("score", IntegerType()), ("descendants", IntegerType()),
    ("text_clean", StringType()), ("timestamp", StringType()), ("_ingested_at", TimestampType()))

SILVER_COMMENTS = _struct(
    ("id", LongType()), ("author", StringType()), ("parent", LongType()),
    ("text_clean", StringType()), ("timestamp", StringType()), ("_ingested_at", TimestampType()))

COMMENTS_SENTIMENT = _struct(
    ("id", LongType()), ("author", StringType()), ("parent", LongType()),
    ("text_clean", StringType()), ("timestamp", StringType()), ("sentiment_result", StringType()))

ENTITY_COUNTS = _struct(("entity_text", StringType()), ("entity_type", StringType()),
                        ("count", LongType()))

KEYWORD_COUNTS = _struct(("keyword", StringType()), ("count", LongType()))

SENTIMENT_BY_DOMAIN = _struct(
    ("domain", StringType()), ("comment_count", LongType()), ("positive", LongType()),
    ("negative", LongType()), ("positive_pct", DoubleType()))

SENTIMENT_WINDOWS = _struct(
    ("window_start", TimestampType()), ("window_end", TimestampType()),
    ("total_comments", LongType()), ("positive_count", LongType()),
    ("negative_count", LongType()), ("positive_ratio", DoubleType()))

KEYWORD_WINDOWS = _struct(
    ("window_start", TimestampType()), ("window_end", TimestampType()),
    ("keyword", StringType()), ("count", LongType()))

WORD_VECTORS = _struct(("word", StringType()), ("vector", ArrayType(FloatType())))

# The Gold tables the dashboard reads, by name.
GOLD_SCHEMAS = {
    "comments_sentiment": COMMENTS_SENTIMENT,
    "entities": ENTITY_COUNTS,
    "keywords": KEYWORD_COUNTS,
    "sentiment_by_domain": SENTIMENT_BY_DOMAIN,
    "sentiment_real_time": SENTIMENT_WINDOWS,
    "keywords_real_time": KEYWORD_WINDOWS,
}
