"""Topic records to Bronze rows, and items back to topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.silver import dedup_by_id
from threadlens.schemas import COMMENT_ITEM, STORY_ITEM

STORY_FIELDS = [f.name for f in STORY_ITEM.fields]
COMMENT_FIELDS = [f.name for f in COMMENT_ITEM.fields]
# Epoch seconds at the start of year 1 and the end of year 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it.

    Spark ignores what follows a value, so the text is read inside an array and inside an
    object. Text after the value can close one of the two early, but not both.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "map<string,string>", STRICT)
    return F.coalesce((F.size(in_array) == 2) & F.map_contains_key(in_object, "end"), F.lit(False))


def parse_items(messages: DataFrame, schema=COMMENT_ITEM) -> DataFrame:
    """Parse each record's JSON value with a fixed item schema.

    Unknown fields are ignored and absent ones are null. A value that is not a
    JSON object with a numeric id yields a row whose id is null; the record's
    partition and offset are kept either way.
    """
    text = F.col("value").cast("string")
    parsed = F.when(is_one_value(text), F.from_json(text, schema, STRICT))
    return messages.select(parsed.alias("_item"), F.col("partition"), F.col("offset"),
                           F.col("timestamp").alias("_produced_at")) \
        .select("_item.*", "partition", "offset", "_produced_at")


def parse_stories(messages: DataFrame) -> DataFrame:
    """Story records to story fields (10 columns) plus transport columns."""
    return parse_items(messages, STORY_ITEM)


def parse_comments(messages: DataFrame) -> DataFrame:
    """Comment records to comment fields (9 columns) plus transport columns."""
    return parse_items(messages, COMMENT_ITEM)


def utc_text(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch seconds in UTC, whatever the session zone.

    Null for times outside the years 0001 to 9999.
    """
    epoch_seconds = F.when(epoch_seconds.between(FIRST_SECOND, LAST_SECOND), epoch_seconds)
    days = F.floor(epoch_seconds / F.lit(86400))
    secs = epoch_seconds - days * F.lit(86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    clock = F.format_string(" %02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                            F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), clock)


def utc_timestamp(text: Column) -> Column:
    """Read a ``yyyy-MM-dd HH:mm:ss`` string as a UTC instant."""
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")


def stamp_times(df: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Add the event time as UTC text and the ingest time of this load."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return df.withColumns({"timestamp": utc_text(F.col("time")), "_ingested_at": stamp})


def transport_lineage(df: DataFrame) -> DataFrame:
    """Keep the record's partition and offset under their Bronze names."""
    return df.withColumnsRenamed({"partition": "_kafka_partition", "offset": "_kafka_offset"})


def to_bronze(messages: DataFrame, schema, batch_id: Column, ingested_at: Column | None = None,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed, time-stamped rows of one load, in Bronze column order."""
    fields = [f.name for f in schema.fields]
    rows = transport_lineage(stamp_times(parse_items(messages, schema), ingested_at))
    return rows.select(*fields, "timestamp", "_ingested_at",
                       batch_id.cast("long").alias("_batch_id"),
                       "_kafka_partition", "_kafka_offset", *keep)


def encode_messages(items: DataFrame, topic: str | Column, fields: list[str] | None = None) -> DataFrame:
    """Items as topic records: the decimal id as key, the item as a JSON value.

    Null fields are left out of the JSON. Rows without an id are not published.
    """
    fields = fields or STORY_FIELDS
    value = F.to_json(F.struct(*[F.col(f) for f in fields]))
    return (items.where(F.col("id").isNotNull())
            .select((F.lit(topic) if isinstance(topic, str) else topic).alias("topic"),
                    F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
                    F.encode(value, "UTF-8").alias("value")))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Records that can't become an item, with the first reason that applies.

    Reasons are ``empty``, ``encoding``, ``syntax`` (not exactly one JSON value),
    ``not_object`` and ``bad_id`` (absent, null or not a whole number of 64 bits).
    """
    text = F.col("value").cast("string")
    reason = (F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
              .when(~F.is_valid_utf8(text), "encoding")
              .when(~is_one_value(text), "syntax")
              .when(~text.rlike(r"^[ \t\r\n]*\{"), "not_object")
              .when(F.from_json(text, "id long", STRICT)["id"].isNull(), "bad_id"))
    return (messages.select("topic", "partition", "offset", reason.alias("reason"), "value")
            .where("reason is not null"))


def catch_up(bronze: DataFrame, messages: DataFrame, schema) -> DataFrame:
    """Bronze with every record of ``bronze`` and ``messages`` once, by partition and offset.

    A landed record keeps its row, that of the latest load if it was written twice; the
    others land as one more load.
    """
    load = bronze.agg(F.coalesce(F.max("_batch_id"), F.lit(0)) + 1).first()[0]
    rows = bronze.withColumn("_landed", F.lit(1)).unionByName(
        to_bronze(messages, schema, F.lit(load)).withColumn("_landed", F.lit(0)))
    return dedup_by_id(rows, order=[F.desc("_landed"), F.desc("_batch_id")],
                       key=["_kafka_partition", "_kafka_offset"]).drop("_landed")
