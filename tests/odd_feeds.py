"""Small synthetic feeds that exercise edge cases, including malformed lines.

The feeds contain low-cardinality keys with one hot key, many tied timestamps, nulls in every column, redelivered rows
and bursts of identical rows. Event times fall before and after the Unix epoch, and rows arrive up to
``MAX_DELAY_SECONDS`` seconds late.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from functools import cache

from shoplens.functions.times import HOUR
from shoplens.sources import feeds

MAX_DELAY_SECONDS = 800

USERS = [7, 7, 7, 7, 12, 13, 26, -5, 2**40, -(2**63) + 1]
IP_ADDRESSES = ["10.0.0.1", "10.0.0.1", "10.0.0.1", "10.0.0.2", "2001:db8::1", ""]
URLS = [
    "/",
    "/",
    "/",
    "/deals",
    "/a.css",
    "/a.css?v=1",
    "/a.CSS",
    "/x.js",
    "/活动",
    "/\U0001f600",
    "/￮",
    '/a,"b"',
]

# Event times cluster around these timestamps; the second and the last are local midnights.
BASE_TIMES = [-31 * HOUR, -8 * HOUR, 0, 3 * HOUR + 17, 16 * HOUR]

_INVALID_NUMBERS = [
    "",
    " 5",
    "5 ",
    "5.0",
    "1e3",
    "+",
    "--5",
    "٣",
    "9223372036854775808",
    '"5"',
    "5\t",
    "0x1f",
]
_EDGE_CASE_NUMBERS = [
    "+5",
    "007",
    "-0",
    "2147483647",
    "2147483648",
    "-9223372036854775808",
]


@cache
def all_feeds():
    """Return ``(feed, rows)`` pairs, with rows in arrival order."""
    rng = random.Random(11)
    typed_feeds = [
        (feeds.BEHAVIOR, _simulate_arrivals(rng, _generate_behavior(rng))),
        (feeds.AD_CLICKS, _simulate_arrivals(rng, _generate_clicks(rng))),
        (feeds.LOGINS, _simulate_arrivals(rng, _generate_logins(rng))),
        *(
            (feed, _simulate_arrivals(rng, rows))
            for feed, rows in zip(
                (feeds.ORDERS, feeds.RECEIPTS), _generate_orders_and_receipts(rng)
            )
        ),
    ]
    requests = _simulate_arrivals(rng, _generate_requests(rng), per_second=1000)
    return [
        *typed_feeds,
        (
            feeds.WEB_REQUESTS,
            [
                (seq, ip, user, time, method, url)
                for seq, ip, user, method, url, time in requests
            ],
        ),
        (
            feeds.MARKETING,
            _simulate_arrivals(rng, _generate_marketing(rng), per_second=1000),
        ),
        (feeds.FEED_LINES, _generate_feed_lines(rng, typed_feeds)),
        (
            feeds.ACCESS_LINES,
            [(seq, _format_access_line(rng, *request)) for seq, *request in requests],
        ),
        (feeds.BEHAVIOR_TOPIC, _generate_topic_messages(rng, typed_feeds[0][1])),
        (
            feeds.CLICK_REVIEWS,
            [(7, True), (12, False), (13, None), (26, False), (99, True)],
        ),
        (feeds.LOGIN_HISTORY, _simulate_arrivals(rng, _generate_logins(rng)[:60])),
    ]


def get_feed_rows(feed):
    return next(rows for candidate, rows in all_feeds() if candidate == feed)


def _simulate_arrivals(rng, rows, per_second=1):
    """Inject duplicates, delays and nulls, then prepend ``seq``. The last field of each row must be its event time."""
    arrivals = rows + rng.sample(rows, len(rows) // 20)
    arrivals.sort(
        key=lambda row: row[-1] / per_second
        + (rng.random() < 0.2) * rng.choice([2, 9, 70, MAX_DELAY_SECONDS])
    )
    return [
        (3 * seq, *(None if rng.random() < 0.02 else value for value in row))
        for seq, row in enumerate(arrivals)
    ]


def _random_time(rng, max_offset):
    return rng.choice(BASE_TIMES) + rng.randint(-max_offset, max_offset)


def _generate_behavior(rng):
    behaviors = ["pv"] * 8 + ["cart", "cart", "fav", "buy", "buy", "PV", "pv ", ""]
    times = [_random_time(rng, 5000) // 60 * 60 for _ in range(600)]
    rows = [
        (
            rng.choice(USERS),
            rng.randint(-1, 8),
            rng.choice([1, 2, -3]),
            rng.choice(behaviors),
            time,
        )
        for time in times
    ]
    funnel = list(enumerate(["pv", "cart", "pv", "fav", "buy"]))
    funnel_rows = [
        (13, 9, 1, behavior, base_time + 220 * step)
        for base_time in BASE_TIMES
        for step, behavior in funnel
    ]
    return rows + funnel_rows + [(7, 3, 1, "pv", 0)] * 200


def _generate_requests(rng):
    methods = ["GET"] * 8 + ["POST", "get"]
    times = [rng.randint(-900_000, 900_000) for _ in range(400)] + [
        2_700_000,
        4_500_000,
        6_300_001,
    ]
    rows = [
        (rng.choice(IP_ADDRESSES), "-", rng.choice(methods), rng.choice(URLS), time)
        for time in times
    ]
    return rows + [("10.0.0.1", "-", "GET", "/", 5000)] * 150


def _generate_clicks(rng):
    provinces = ["north", "north", "North", "south", ""]
    rows = [
        (
            rng.choice(USERS),
            rng.randint(1, 4),
            rng.choice(provinces),
            "town",
            _random_time(rng, 4000),
        )
        for _ in range(400)
    ]
    midnight_clicks = [
        (7, 1, "north", "town", BASE_TIMES[1] + rng.randint(-900, 900))
        for _ in range(300)
    ]
    return rows + midnight_clicks + [(12, 2, "south", "town", 5)] * 130


def _generate_marketing(rng):
    behaviors = ["CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"]
    channels = ["store", "store", "feed", "Feed", ""]
    return [
        (
            rng.choice(USERS),
            rng.choice(behaviors),
            rng.choice(channels),
            rng.randint(-3_000_000, 3_000_000),
        )
        for _ in range(300)
    ]


def _generate_logins(rng):
    states = ["fail"] * 8 + ["success", "success", "FAIL", ""]
    rows = [
        (
            rng.choice(USERS),
            rng.choice(IP_ADDRESSES),
            rng.choice(states),
            _random_time(rng, 25),
        )
        for _ in range(700)
    ]
    spraying_attempts = [
        (100 + user, "10.9.9.9", "fail", 200 * user) for user in range(25)
    ]
    return rows + spraying_attempts + [(7, "10.0.0.1", "fail", 2)] * 100


def _generate_orders_and_receipts(rng):
    event_types = ["create"] * 4 + ["pay"] * 5 + ["modify", "PAY"]
    orders, receipts = [], []
    for _ in range(500):
        order_id = rng.choice(
            [1, 1, rng.randint(2, 150), rng.randint(2, 150), rng.randint(2, 150)]
        )
        start = (
            rng.choice(BASE_TIMES) + rng.randint(-8, 8) * 480
            if order_id == 1
            else BASE_TIMES[order_id % 5] + order_id
        )
        time = start + rng.choice([0, 0, 1, 60, 899, 900, 959, 960, 2000])
        event_type = rng.choice(event_types)
        tx_id = (
            ""
            if event_type == "create"
            else rng.choice(["000", "000", f"t{order_id}", f"T{order_id}", " ", ""])
        )
        orders.append((order_id, event_type, tx_id, time))
        for _ in range(rng.choice([0, 1, 1, 2]) if event_type != "create" else 0):
            lag = rng.choice([-4, -3, -1, 0, 0, 2, 4, 5, 6, 300])
            receipts.append(
                (
                    rng.choice([tx_id] * 9 + ["lost"]),
                    rng.choice(["card", "wallet", ""]),
                    time + lag,
                )
            )
    return orders, receipts


def _format_delimited_line(rng, fields):
    tokens = ["" if value is None else str(value) for value in fields]
    random_draw = rng.random()
    if random_draw < 0.08:
        tokens[rng.randrange(len(tokens))] = rng.choice(_INVALID_NUMBERS)
    elif random_draw < 0.14:
        tokens[rng.randrange(len(tokens) - 1)] = rng.choice(_EDGE_CASE_NUMBERS)
    elif random_draw < 0.18:
        tokens = tokens[: rng.randrange(len(tokens))]
    elif random_draw < 0.22:
        tokens += ["extra", ""]
    return ",".join(tokens)


def _generate_feed_lines(rng, typed_feeds):
    interleaved_lines = sorted(
        (index / len(rows), feed.layout, _format_delimited_line(rng, row[1:]))
        for feed, rows in typed_feeds
        for index, row in enumerate(rows)
    )
    interleaved_lines.append((1, "Behavior", "1,2,3,pv,4"))
    return [
        (seq, layout, f"{layout}/part.csv", line)
        for seq, (_, layout, line) in enumerate(interleaved_lines)
    ]


def _format_access_line(rng, ip, user, method, url, epoch_ms):
    tz = timezone(timedelta(minutes=rng.choice([0, 480, -210, 1080])))
    timestamp = (
        "-"
        if epoch_ms is None
        else datetime.fromtimestamp(epoch_ms // 1000, tz).strftime(
            "%d/%m/%Y:%H:%M:%S %z"
        )
    )
    malformed_timestamps = [
        "30/02/2025:10:00:00 +0000",
        "01/03/2025:24:00:00 +0000",
        "1/03/2025:10:00:00 +0000",
        "01/Mar/2025:10:00:00 +0000",
        "01/03/2025:10:00:00 +1801",
        "01/03/2025:10:00:00 +0060",
        "01/03/2025:10:00:00 UTC",
        f" {timestamp}",
    ]
    timestamp = rng.choice(malformed_timestamps) if rng.random() < 0.1 else timestamp
    return f"{ip or ''} {user} - {timestamp} {method or ''} {url or ''}{rng.choice(['', '', ' HTTP/1.1 200'])}"


def _generate_topic_messages(rng, behavior_rows):
    start = datetime(2025, 3, 10, tzinfo=UTC)
    messages = [
        (
            seq // 6,
            seq % 2,
            start + timedelta(seconds=seq),
            None if seq % 41 == 0 else _format_delimited_line(rng, fields),
        )
        for seq, *fields in behavior_rows
    ]
    arrivals = [(position, message) for position, message in enumerate(messages)]
    arrivals += [
        (position + rng.randint(0, 400), message)
        for position, message in rng.sample(arrivals, 80)
    ]
    return [message for _, message in sorted(arrivals, key=lambda arrival: arrival[0])]
