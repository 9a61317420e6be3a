"""Between topic messages and typed events. Batch and streaming jobs share these functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from shopstrata.functions.json_values import parse_json_object
from shopstrata.functions.times import parse_instant
from shopstrata.schemas import Feed


def decode(messages: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """One event per message: the `keep` columns, the feed's fields and event_time.

    A value that is not one complete JSON object gives nulls in all fields.
    """
    return _with_payload(messages, feed).select(*keep, *_event_columns(feed))


def valid_events(
    messages: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `decode`, without the messages that lack the feed's id.

    Only the id is required: order updates leave their other fields out on purpose.
    """
    return decode(messages, feed, keep).filter(col(feed.id_field).isNotNull())


def validate(messages: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Like `decode`, plus a `reason` that says why a message is invalid, or is null."""
    reason = (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(col("payload").isNull(), "not_json_object")
        .when(col("payload")[feed.id_field].isNull(), "missing_key")
    )
    columns = [*keep, *_event_columns(feed), reason.alias("reason")]
    return _with_payload(messages, feed).select(*columns)


def encode(events: DataFrame, feed: Feed) -> DataFrame:
    """A binary key and JSON value for each event that has an id; null fields are left out."""
    value = to_json(struct(*feed.fields), {"ignoreNullFields": "true"})
    return events.filter(col(feed.id_field).isNotNull()).select(
        col(feed.id_field).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def cast_key_value_to_string(messages: DataFrame) -> DataFrame:
    """Turn key and value into text; each invalid byte sequence shows as U+FFFD."""
    return messages.withColumns(
        {name: make_valid_utf8(col(name).cast("string")) for name in ("key", "value")}
    )


def _with_payload(messages: DataFrame, feed: Feed) -> DataFrame:
    # A filter is not pushed through a generator. With a plain projection, every filter on a
    # field would be given its own copy of the JSON parsing.
    payload = explode(array(parse_json_object(col("value"), feed.fields)))
    return messages.select("*", payload.alias("payload"))


def _event_columns(feed: Feed) -> list[Column]:
    fields = [col("payload")[name].alias(name) for name in feed.fields]
    return [*fields, parse_instant(col("payload.timestamp")).alias("event_time")]
