"""A small synthetic shop dataset that covers edge cases, including malformed messages.

Timestamps fall on 30-minute boundaries, plus or minus a microsecond, so ties and gaps of exactly
30 minutes, 24 hours or 7 days are common. The data is skewed toward one user, session and order.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopstrata import schemas
from shopstrata.functions.shop import EVENT_TYPES, ORDER_STATUSES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
COLUMNS = {
    "click_topic": schemas.MESSAGE_COLUMNS,
    "order_topic": schemas.MESSAGE_COLUMNS,
    "bronze_clickstream": schemas.CLICK_COLUMNS,
    "bronze_order_events": {**schemas.ORDER_EVENT_COLUMNS, "snapshot_id": "bigint"},
    "order_snapshots": schemas.SNAPSHOT_COLUMNS,
    "consumer_offsets": schemas.OFFSET_COLUMNS,
}

_DAYS = [(3, 7), (3, 8), (4, 5), (4, 6), (4, 13), (4, 19), (4, 20), (4, 27)]
_DAYS += [(5, 9), (5, 10), (5, 12)]
# The last two sort differently by code point and by UTF-16 code unit.
_USERS = (
    ["busy"] * 12 + [f"u{n}" for n in range(16)] + ["", " u1", "U1", "～", "\U0001f600"]
)
_PAGES = [
    "/home",
    "/home",
    "/checkout",
    "/cart",
    "/HOME",
    "",
    '/search?q="é\\',
    "/product/1\n",
]
_PAGES += [
    "/product/1?ref=a",
    "/product/01",
    "/product/x",
    *(f"/product/{n}" for n in range(1, 9)),
]
_PAGES += ["/search?q=red+hat", "/search?page=2&q=red%20hat&q=other", "/search?q="]
_AMOUNTS = [0.0, -12.5, 0.1, 0.2, 0.125, 10.0, 10.0, 19.99, 250.0, 123456789.01]
_MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"ping",
    b"17",
    b"null",
    b"{}",
    b'[{"user_id": "u1", "order_id": "o1"}]',
    b'{"user_id": "u1", "order_id": "o1"',
    b'{"user_id": "u1", "order_id": "o1"} and more',
    b'{"user_id": "u1", "order_id": "o1"}{"user_id": "u2"}',
    b"{'user_id': 'u1', 'order_id': 'o1'}",
    b'{"user_id": "u\xff", "order_id": "o\xfe"}',
    b'{"USER_ID": "u1", "ORDER_ID": "o1"}',
    b'{"user_id": null, "order_id": null, "client": {"user_id": "u1", "order_id": "o1"}}',
    b'{"user_id": 7, "order_id": 8, "amount": "9.5", "items": "sku-1", "page": true}',
    b'{"order_id": "on either topic", "status": "paid", "timestamp": "2026-05-11T10:00:00Z"}',
    b'{"user_id": "on either topic", "page": "/home"}',
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six export tables."""
    rng = random.Random(seed)
    clicks = (
        [_random_click(rng) for _ in range(900)]
        + _bot_clicks()
        + _linked_account_clicks()
    )
    order_events = [_random_order_event(rng) for _ in range(700)]
    topics = {
        "click_topic": _random_messages(
            rng, clicks[500:900] + rng.choices(clicks, k=60)
        ),
        "order_topic": _random_messages(
            rng, order_events[400:] + rng.choices(order_events, k=40)
        ),
    }
    bronze_clicks = (
        clicks[:600] + clicks[900:] + rng.choices(clicks[:50], k=80) + [{}, {}]
    )
    bronze_orders = order_events[:500] + rng.choices(order_events[:50], k=40) + [{}]
    return {
        **topics,
        "bronze_clickstream": bronze_clicks,
        "bronze_order_events": [
            {**row, "snapshot_id": rng.randrange(22)} for row in bronze_orders
        ],
        "order_snapshots": [
            _random_snapshot(rng, snapshot_id) for snapshot_id in range(2, 25)
        ],
        "consumer_offsets": _offsets(rng, [*topics, "ORDER_TOPIC"]),
    }


def write_export(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write an export as Parquet files. Omitted tables are written empty."""
    for table_name in COLUMNS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in COLUMNS[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def message(offset: int, value: dict | bytes | None, partition: int = 0) -> dict:
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "broker_time": datetime(2026, 5, 10, tzinfo=UTC)
        + timedelta(minutes=10 * offset),
    }


def _value_or_none(
    rng: random.Random, value: object, probability: float = 0.95
) -> object:
    return value if rng.random() < probability else None


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2026, *rng.choice(_DAYS), tzinfo=UTC) + timedelta(
        minutes=30 * rng.randrange(-2, 4), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_time_fields(rng: random.Random) -> dict:
    if rng.random() < 0.04:
        return {"timestamp": rng.choice([None, "", "soon", "2026-13-41T00:00:00Z"])}
    event_time = _random_timestamp(rng)
    tz = rng.choice([UTC, UTC, UTC, timezone(timedelta(hours=-3.5)), None])
    local_time = event_time.astimezone(tz) if tz else event_time.replace(tzinfo=None)
    return {"timestamp": local_time.isoformat(), "event_time": event_time}


def _random_click(rng: random.Random) -> dict:
    user_id = rng.choice(_USERS)
    session_id = (
        "endless" if user_id in ("busy", "u2") else f"{user_id}-{rng.randrange(5)}"
    )
    return {
        "user_id": _value_or_none(rng, user_id),
        "session_id": _value_or_none(rng, session_id),
        "event_type": _value_or_none(
            rng, rng.choice([*EVENT_TYPES, "product_click", "Checkout"])
        ),
        "page": _value_or_none(rng, rng.choice(_PAGES)),
        **_random_time_fields(rng),
    }


def _make_click(user_id: str, session_id: str, page: str, event_time: datetime) -> dict:
    fields = (
        user_id,
        session_id,
        "page_view",
        page,
        event_time.isoformat(),
        event_time,
    )
    return dict(zip(schemas.CLICK_COLUMNS, fields, strict=True))


def _bot_clicks() -> list[dict]:
    """Generate a bot session that spans midnight, crawling otherwise unvisited pages every 2s."""
    start = datetime(2026, 4, 5, 23, 59, 10, tzinfo=UTC)
    pages = ["/home", *(f"/deep/{n // 8}" for n in range(47))]
    return [
        _make_click("script", "script", page, start + timedelta(seconds=2 * n))
        for n, page in enumerate(pages)
    ]


def _linked_account_clicks() -> list[dict]:
    event_time = datetime(2026, 4, 1, tzinfo=UTC)
    return [
        _make_click(f"c{n // 2:02}", f"s{(n + 1) // 2}", "/island", event_time)
        for n in range(24)
    ]


def _random_order_event(rng: random.Random) -> dict:
    status = rng.choice(
        [*ORDER_STATUSES, "placed", "placed", "placed", "returned", "PAID"]
    )
    fill_rate = 0.9 if status == "placed" else 0.1
    items = [
        _value_or_none(rng, f"sku-{rng.randrange(1, 13)}")
        for _ in range(rng.randrange(7))
    ]
    return {
        "order_id": _value_or_none(
            rng, "crowded" if rng.random() < 0.3 else f"o{rng.randrange(160)}"
        ),
        "user_id": _value_or_none(rng, rng.choice([*_USERS, "only orders"]), fill_rate),
        "status": _value_or_none(rng, status),
        "amount": _value_or_none(rng, rng.choice(_AMOUNTS), fill_rate),
        "items": _value_or_none(rng, items, fill_rate),
        **_random_time_fields(rng),
    }


def _random_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    payloads = [
        {name: value for name, value in event.items() if name != "event_time"}
        for event in events
    ]
    values = rng.sample(
        payloads + _MALFORMED_VALUES, len(payloads) + len(_MALFORMED_VALUES)
    )
    return [
        {
            **message(offset, value, rng.randrange(4)),
            "key": rng.choice([None, b"", b"k", b"\xff"]),
        }
        for offset, value in enumerate(values)
    ]


def _random_snapshot(rng: random.Random, snapshot_id: int) -> dict:
    fields = (
        snapshot_id,
        _value_or_none(rng, snapshot_id - 1),
        _random_timestamp(rng),
        "append",
        f"list-{snapshot_id}",
    )
    return dict(zip(schemas.SNAPSHOT_COLUMNS, fields, strict=True))


def _offsets(rng: random.Random, topics: list[str]) -> list[dict]:
    """Generate offset ranges, some overlapping, empty or inverted. Partition 2 has no commits."""
    return [
        {
            "batch_id": batch_id,
            "topic": topic,
            "partition_id": partition,
            "start_offset": 40 * batch_id,
            "end_offset": 40 * batch_id + rng.choice([-5, 0, 40, 40, 70]),
            "committed_at": _value_or_none(
                rng, _random_timestamp(rng), 0 if partition == 2 else 0.8
            ),
        }
        for topic in topics
        for batch_id in range(6)
        for partition in range(3 if batch_id == 5 else 2)
    ]
