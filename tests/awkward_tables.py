"""Generate small versions of all input tables with many edge cases.

All data is synthetic, including the corrupted cells and the malformed responses.
"""

import datetime
import json
import math
import random
from collections.abc import Iterator
from itertools import count, product
from pathlib import Path

from gridtide.sources.payloads import FEEDS, NARROW_DEMAND_FIELD, Feed
from tests.support import HALF_HOUR, parse_utc, write_table

HOUR = datetime.timedelta(hours=1)
DAY = datetime.timedelta(days=1)
MICROSECOND = datetime.timedelta(microseconds=1)
SECOND = datetime.timedelta(seconds=1)
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf)

BLANK_CELLS = (None, "", "  ")
BAD_TIME_CELLS = (
    *BLANK_CELLS,
    "NaT",
    "2024",
    "2024-02-30",
    "2024-01-01T24:00",
    "2024-01-01Z",
)
BAD_TIME_CELLS += ("2024-1-1", "\t2024-01-01")
BAD_NUMBER_CELLS = (
    *BLANK_CELLS,
    "NaN",
    "Infinity",
    "1d",
    "12f",
    "1,204",
    "1e999",
    "0x10",
)
BAD_NUMBER_CELLS += ("١٢", 'a "b", c\\', "1\n2")
INVALID_RESPONSES = (
    None,
    "",
    "   ",
    "null",
    "42",
    '"[]"',
    "<html>503</html>",
    '{"error": "slow down", "status": 429}',
    '[{"startTime": "2025-10-21T00:00Z"',
    '[{"startTime": "2025-10-21T00:00Z"}] trailing',
    '[{"startTime": "2025-10-21T00:00Z"}, 7]',
    '[{"startTime": "2025-10-21T00:00Z"}, null]',
    "[{'startTime': '2025-10-21T00:00Z'}]",
    '{"startTime": ["2025-10-21T00:00Z"], "other": [1, 2]}',
    '{"startTime": ["2025-10-21T00:00Z"], "other": null}',
    '{"startTime": ["2025-10-21T00:00Z"], "data": [1]}',
    '{"data": null}',
    '{"data": "[]"}',
)
MINIMAL_RESPONSES = (
    "[]",
    " {} ",
    '{"data": []}',
    '{"data": {}}',
    '{"startTime": [], "publishTime": []}',
    '{"data": [], "startTime": ["2025-10-21T00:00Z"]}',
    "[{}]",
    '{"other": [1, 2]}',
    '[{"STARTTIME": "2025-10-21T00:00Z", "startTime": true, "generation": [1], "nationalDemand": {"mw": 1}}]',
)


def write_all_tables(output_dir: Path) -> None:
    builders = {
        "load_history": load_history,
        "publications": publications,
        "feed_payloads": feed_payloads,
        "feed_csv_rows": feed_csv_rows,
        "fuel_outturns": lambda rng: generate_component_rows(
            rng, [(1,), (2,)], ["gas", "wind", "WIND ", "link"]
        ),
        "zone_forecasts": lambda rng: generate_component_rows(
            rng, [(1, "demand"), (1, "supply")], ["Z1", "Z2", "z1"]
        ),
        "backfill_requests": backfill_requests,
    }
    for name, build in builders.items():
        rng = random.Random(name)
        rows = list(build(rng))
        rng.shuffle(rows)
        write_table(output_dir, name, rows)


def half_hour_range(start: str, n: int) -> list[datetime.datetime]:
    return [parse_utc(start) + i * HALF_HOUR for i in range(n)]


def simulate_load(
    time: datetime.datetime, rng: random.Random, noise_std: float = 300
) -> float:
    drift = 1500 * math.sin(time.timestamp() / 200_000)
    return round(
        30_000
        - 400 * abs(time.hour - 18)
        - 2500 * (time.weekday() > 4)
        + drift
        + rng.gauss(0, noise_std),
        1,
    )


def sometimes(rng: random.Random, probability: float, value, replacements):
    return rng.choice(replacements) if rng.random() < probability else value


def load_history(rng: random.Random) -> Iterator[tuple]:
    def dirty_load(i, time):
        return sometimes(rng, 0.02, simulate_load(time, rng), INVALID_NUMBERS)

    def dirty_load_with_outliers(i, time):
        return {400: 90_000.0, 448: 0.0, 497: 70_000.0, 700: 5e6}.get(i) or dirty_load(
            i, time
        )

    def clean_load(i, time):
        return simulate_load(time, rng)

    def periodic_load(i, time):
        return 100.0 + (i % 48) ** 2 % 31

    seasonal_times = [
        *half_hour_range("2024-03-26", 400),
        *half_hour_range("2024-08-28", 350),
        *half_hour_range("2024-10-25", 200),
        *half_hour_range("2024-11-27", 500),
    ]
    times_with_gaps = [time for time in seasonal_times if rng.random() > 0.004]
    unaligned_times = [
        *half_hour_range("2024-08-30T00:10", 60),
        parse_utc("2024-03-31T00:59:59.999999"),
        parse_utc("2024-10-27T01:00:00.000001"),
    ]
    series_specs = {
        (1, "demand"): (
            sorted(times_with_gaps + unaligned_times),
            dirty_load_with_outliers,
            dirty_load,
        ),
        (1, "supply"): (half_hour_range("2024-11-20", 900), clean_load, dirty_load),
        (2, "demand"): (
            half_hour_range("2024-01-20", 1000),
            lambda i, t: 1234.7 if 250 < i < 700 else clean_load(i, t) / 25,
            clean_load,
        ),
        (2, "supply"): (half_hour_range("2024-01-28", 4), clean_load, clean_load),
        (3, "demand"): (
            half_hour_range("2025-10-27", 480),
            dirty_load,
            lambda i, t: 29_000.1,
        ),
        (4, "demand"): (
            half_hour_range("2025-10-28", 400),
            lambda i, t: None,
            clean_load,
        ),
        (5, "demand"): (
            half_hour_range("2025-11-04", 200),
            dirty_load,
            lambda i, t: math.nan,
        ),
        (6, "demand"): (
            half_hour_range("2024-05-01T17:00", 252),
            clean_load,
            clean_load,
        ),
        (7, "demand"): (
            half_hour_range("2024-05-06T13:00", 290),
            clean_load,
            clean_load,
        ),
        (8, "demand"): (
            half_hour_range("2024-06-01", 700),
            periodic_load,
            lambda i, t: periodic_load(i, t) + rng.random(),
        ),
        (9, "demand"): (
            half_hour_range("2024-07-01", 320),
            lambda i, t: float(i * i % 97),
            lambda i, t: 2.0 * (i * i % 97),
        ),
        (10, "supply"): (
            half_hour_range("1969-12-27", 420),
            lambda i, t: rng.gauss(0, 5),
            lambda i, t: rng.gauss(-1, 5),
        ),
        (11, "demand"): (half_hour_range("2024-02-29", 1), clean_load, clean_load),
        (12, "demand"): (
            half_hour_range("2024-02-29", 2),
            lambda i, t: (-3.0, 3.0)[i],
            clean_load,
        ),
    }
    for key, (times, actual_fn, forecast_fn) in series_specs.items():
        for i, time in enumerate(times):
            yield *key, time, actual_fn(i, time), forecast_fn(i, time)


def generate_publish_times(
    kind: str, start: datetime.datetime, rng: random.Random
) -> list:
    """Return publish times for a period's versions, sampled at, just before and just after the relevant cutoffs."""
    if kind == "actual":
        return [
            start + HALF_HOUR,
            *rng.sample(
                [start + HALF_HOUR, start + DAY, start + 72 * HOUR, start + 9 * DAY], 1
            ),
        ]
    midnight = start.replace(hour=0, minute=0, second=0, microsecond=0)
    lead_times = [
        30 * HOUR,
        6 * HOUR + MICROSECOND,
        6 * HOUR,
        2 * HOUR + MICROSECOND,
        SECOND - MICROSECOND,
    ]
    if midnight.day % 3:
        lead_times += [2 * HOUR, SECOND, SECOND]
    advance_times = [midnight - lead for lead in rng.sample(lead_times, 3)]
    return [*advance_times, rng.choice([midnight, start, start + SECOND])]


def publications(rng: random.Random) -> Iterator[tuple]:
    dst_periods = [
        *half_hour_range("2024-03-30T12:00", 100),
        *half_hour_range("2024-10-26T23:00", 50),
        parse_utc("2024-10-27T05:07"),
    ]
    partial_day_periods = [
        *half_hour_range("2024-06-01", 45),
        *half_hour_range("2024-06-02", 46),
        *half_hour_range("2024-06-03", 47),
        *half_hour_range("2024-06-05", 48),
    ]
    periods = {
        (1, "demand"): half_hour_range("2025-11-01", 480),
        (1, "supply"): dst_periods,
        (3, "demand"): partial_day_periods
        + [parse_utc("2024-07-01") + day * DAY for day in range(12)],
        (13, "demand"): half_hour_range("2025-11-10", 3),
    }
    for (area, series), kind in product(periods, ("actual", "forecast")):
        if (area, kind) == (13, "actual"):
            continue
        for start in periods[area, series]:
            for published_at in generate_publish_times(kind, start, rng):
                fetched_at = published_at + rng.choice(
                    [0 * HOUR, 0 * HOUR, MICROSECOND, DAY, DAY + MICROSECOND, 20 * DAY]
                )
                times = (
                    sometimes(rng, 0.02, published_at, [None]),
                    sometimes(rng, 0.01, start, [None]),
                )
                row = (
                    area,
                    series,
                    kind,
                    *times,
                    sometimes(rng, 0.02, simulate_load(start, rng), INVALID_NUMBERS),
                    fetched_at,
                )
                yield from [row] * rng.choice([1, 1, 1, 3])
    yield 14, "demand", "forecast", parse_utc("2024-01-01T22:30"), None, 1.0, parse_utc(
        "2024-01-02"
    )
    yield 14, "demand", "forecast", parse_utc("2024-01-01T19:00"), parse_utc(
        "2024-01-02"
    ), 2.0, parse_utc("2024-01-02")
    yield 15, "supply", "actual", None, None, None, parse_utc("2024-01-02")


def format_time_cell(time: datetime.datetime, rng: random.Random) -> str | None:
    naive = time.replace(tzinfo=None)
    offset_time = time.astimezone(datetime.timezone(-3.5 * HOUR))
    variants = [
        f"{naive.isoformat()}Z",
        f" {naive} ",
        offset_time.isoformat(),
        f"{naive.isoformat('T', 'microseconds')}999Z",
    ]
    if not (time.second or time.microsecond):
        variants += [
            f"{naive:%Y-%m-%dT%H:%M}Z",
            f"{naive:%Y-%m-%d %H:%M}",
            offset_time.isoformat(timespec="minutes"),
        ]
    if naive.time() == datetime.time.min:
        variants = [str(naive.date())]
    return sometimes(rng, 0.02, rng.choice(variants), BAD_TIME_CELLS)


def format_number_cell(value: float, rng: random.Random) -> str | None:
    variants = [
        str(value),
        f" +{value} ",
        f"{value:.6E}",
        f"{value:.0f}.",
        f"-.{abs(value):.0f}",
    ]
    return sometimes(rng, 0.05, rng.choice(variants), BAD_NUMBER_CELLS)


def feed_csv_rows(rng: random.Random) -> Iterator[tuple]:
    for area, (series, kind) in product(
        [1, 2], [("demand", "actual"), ("demand", "forecast"), ("supply", "actual")]
    ):
        for start in half_hour_range("2024-02-28", 110 * area):
            published_at = rng.choice(generate_publish_times(kind, start, rng))
            cells = (
                format_time_cell(published_at, rng),
                format_time_cell(start, rng),
                format_number_cell(simulate_load(start, rng), rng),
            )
            yield from [(area, series, kind, *cells)] * rng.choice([1, 1, 2])
    for cell in (*BAD_TIME_CELLS, *BAD_NUMBER_CELLS, "9" * 3000 + "x"):
        yield 3, "demand", "actual", cell, cell, cell
    yield 4, "demand", "forecast", None, "2024-01-01", None


def generate_feed_records(
    feed: Feed, day: datetime.datetime, rng: random.Random
) -> Iterator[dict]:
    fuels = ["gas", "wind"] if feed.in_components else [None]
    for start in (day + i * HALF_HOUR for i in range(-2, 50)):
        for published_at, fuel in product(
            generate_publish_times(feed.kind, start, rng)[:2], fuels
        ):
            value = simulate_load(start, rng)
            record = {
                "publishTime": format_time_cell(published_at, rng),
                "startTime": format_time_cell(start, rng),
                feed.value_member: sometimes(
                    rng,
                    0.05,
                    value,
                    [f" {value} ", round(value), True, None, "n/a", [1]],
                ),
                NARROW_DEMAND_FIELD: sometimes(
                    rng, 0.05, value - rng.randrange(2000), [None]
                ),
                **({"fuelType": fuel} if fuel else {}),
            }
            yield {name: cell for name, cell in record.items() if rng.random() > 0.005}


def serialize_response(records: list[dict], variant: int) -> str:
    columns = {
        name: [record.get(name) for record in records]
        for name in sorted(set().union(*records))
    }
    payloads = [
        records,
        {"note": "x", "data": records},
        columns,
        {"data": columns, "startTime": [1]},
    ]
    return json.dumps(payloads[variant % 4], indent=1 if variant % 3 == 0 else None)


def feed_payloads(rng: random.Random) -> Iterator[tuple]:
    ids = count(1)

    def make_payload_row(
        area: int, feed: Feed, day: datetime.datetime, response: str | None
    ) -> tuple:
        return (
            next(ids),
            area,
            feed.series,
            feed.kind,
            day.date(),
            day + rng.randrange(1, 200) * HOUR,
            response,
        )

    boundary_days = [
        parse_utc("2023-11-10"),
        parse_utc("2023-11-11"),
        parse_utc("2025-11-10"),
        parse_utc("2025-11-11"),
    ]
    area_days = [(1, parse_utc("2025-10-20") + n * DAY) for n in range(8)] + [
        (2, day) for day in boundary_days
    ]
    for (area, day), feed in product(area_days, FEEDS):
        response = serialize_response(
            list(generate_feed_records(feed, day, rng)), rng.randrange(12)
        )
        for _ in range(rng.choice([1, 1, 2])):
            yield make_payload_row(area, feed, day, response)
    for n, response in enumerate(INVALID_RESPONSES + MINIMAL_RESPONSES):
        yield make_payload_row(
            3, FEEDS[n % 4], parse_utc("2025-10-20") + n // 4 * DAY, response
        )
    yield make_payload_row(1, FEEDS[0], parse_utc("2025-10-20"), "null")


def generate_component_rows(
    rng: random.Random, keys: list[tuple], component_names: list[str]
) -> Iterator[tuple]:
    for key, start in product(keys, half_hour_range("2024-05-01", 100)):
        for published_at in generate_publish_times("forecast", start, rng):
            invalid_rate = rng.choice([0.05, 0.05, 0.05, 1])
            for name in rng.choices([*component_names, None], k=rng.randrange(1, 6)):
                times = (
                    sometimes(rng, 0.02, published_at, [None]),
                    sometimes(rng, 0.02, start, [None]),
                )
                row = (
                    *key,
                    name,
                    *times,
                    sometimes(
                        rng,
                        invalid_rate,
                        rng.choice([-10.1, 10.1, 250.5, 0.0]),
                        INVALID_NUMBERS,
                    ),
                )
                yield from [row] * rng.choice([1, 1, 2])


def backfill_requests(rng: random.Random) -> Iterator[tuple]:
    requests = [
        (1, "2025-10-29", 10),
        (1, "2025-10-29", 10),
        (1, "2025-10-21", 3),
        (2, "2025-11-10", None),
    ]
    requests += [
        (3, "2025-10-27", 7),
        (4, "2024-03-01", 0),
        (5, "2024-03-01", -1),
        (6, "2024-03-31", 1),
    ]
    for request_id, (area, as_of_date, days_back) in enumerate(requests):
        yield request_id, area, datetime.date.fromisoformat(as_of_date), days_back
