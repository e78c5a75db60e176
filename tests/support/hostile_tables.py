"""Edge-case input tables. All rows are synthetic, and the malformed ones are intentional."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.building import day, build_series_rows

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1
START_DATE = date(2024, 4, 20)
SCENARIOS = [
    *["", " ", "web", "Web", "web ", " web", "null", "007", "café", "café", "#note"],
    *[
        'say "hi", ok',
        '"',
        '""',
        "back\\",
        "\\N",
        "tab\t",
        "two\nlines",
        "cr\r",
        "\r\n",
        "a<br>b",
    ],
    *["ｗeb", "\U0001f381", "﻿mark", "100%s", "x" * 255],
]
INTEGER_TEXTS = [
    *[
        "7",
        "007",
        "+7",
        "-7",
        " 7 ",
        "-0",
        "7\n",
        "7\r",
        "\t7",
        "7.0",
        "1e3",
        "",
        "+",
        "７",
    ],
    *[
        str(INT_MAX),
        str(INT_MAX + 1),
        str(INT_MIN),
        str(LONG_MAX),
        str(LONG_MAX + 1),
        None,
    ],
    "0" * 40 + "7",
]
DATE_TEXTS = [
    *[
        "2024-02-29",
        " 2024-02-29 ",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 00:00:00",
        "2024-02",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29\n",
        "20240229",
        "",
        None,
    ],
]


def build_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    counters = _generate_counters(rng)
    return {
        "daily_activities": counters,
        "anomaly_requests": _generate_requests(rng),
        "activity_staging": _generate_staging_rows(rng),
        "activity_payloads": _generate_payloads(rng),
        "activity_changes": _generate_changes(rng, counters),
        "activity_lookups": [
            (n, *_generate_corrupted_key(rng, counters)) for n in range(300)
        ],
        "counter_increments": _generate_increments(rng, counters),
        "events": _generate_events(rng),
    }


def _generate_counters(rng):
    def sample_values(values, num_days):
        return [rng.choice(values) for _ in range(num_days)]

    rows = [
        # One value in five is exactly two standard deviations from the mean, at three magnitudes.
        *build_series_rows([1, 1, 1, 1, 8] * 3, 1),
        *build_series_rows([INT_MAX] * 4 + [INT_MAX - 3], 2),
        *build_series_rows([INT_MIN] * 4 + [INT_MAX], 3),
        *build_series_rows([5, 5, None, None, 5, 5], 4, start=date(2023, 12, 29)),
        *build_series_rows([9], 5, start=date(2023, 12, 31)),
        *build_series_rows(
            sample_values([-9, -8, -7, -7, -60], 80), -6, start=START_DATE
        ),
        *build_series_rows(
            sample_values([INT_MAX, INT_MAX - 1, INT_MAX - 2] * 9 + [None], 80),
            LONG_MAX,
            "a",
            START_DATE,
        ),
        *build_series_rows(
            sample_values([INT_MAX, INT_MAX - 5], 70), LONG_MAX, "b", START_DATE
        ),
        *build_series_rows(
            sample_values([0, 0, 0, 3, -3, None], 80), 8, start=START_DATE
        ),
        *build_series_rows(
            [50, *[None] * 800, *sample_values([48, 50, 52], 45)],
            9,
            start=date(2022, 3, 1),
        ),
        *build_series_rows(
            [*sample_values([20, 21, 22], 35), *[None] * 12, 20, 90],
            10,
            start=START_DATE,
        ),
        *build_series_rows(sample_values([3, 4], 9), 10, "young", date(2024, 6, 10)),
        *build_series_rows([3, 4, 5], 10, "one training day", date(2024, 5, 31)),
        *build_series_rows([20], 10, "future", date(2025, 6, 30)),
        *[(11, "unknown", day(n), None) for n in range(4)],
        *[
            (12, "web", day(n), value)
            for n, value in enumerate([None, 4, None, 6, None])
        ],
    ]
    for scenario in SCENARIOS:
        values = sample_values(
            [2, 2, 4, 4, 6, None, None] * 6 + [40], rng.randint(1, 75)
        )
        rows += build_series_rows(
            values, 7, scenario, day(rng.randint(0, 3), START_DATE)
        )
    rng.shuffle(rows)
    return rows


def _randomly_nullify(rng, value):
    return None if rng.random() < 0.04 else value


def _generate_corrupted_key(rng, counters):
    activity_id, scenario, activity_date, _ = rng.choice(counters[:150])
    perturbed_date = day(rng.choice([0, 0, 0, 1, -90]), activity_date)
    perturbed_scenario = rng.choice([scenario] * 9 + ["new"])
    return [
        _randomly_nullify(rng, value)
        for value in (activity_id, perturbed_scenario, perturbed_date)
    ]


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_requests(rng):
    windows = [
        *INTEGER_TEXTS,
        "30",
        "60",
        "-400",
        "739065",
        "739067",
        "-2912992",
        "-2912995",
    ]
    model_types = ["isolation_tree", "k_means"] * 5 + ["K_MEANS", "k_means ", "", None]
    activity_ids = [1, 4, -6, 7, 7, 7, 9, 10, 11, 99, LONG_MAX, None]
    timestamps = [datetime(2024, 6, 29, 23, 59, 59, 999_999), datetime(2024, 6, 30)]
    return [
        (n, *map(rng.choice, (timestamps, model_types, activity_ids, windows)))
        for n in range(400)
    ]


def _generate_staging_rows(rng):
    scenarios = ["web"] * 20 + [*SCENARIOS, None, "x" * 256, "\U0001f381" * 255]
    integers = INTEGER_TEXTS + ["7"] * 20
    dates = DATE_TEXTS + ["2024-02-29"] * 10
    return [
        (
            n,
            f"dump-{n % 3}.csv",
            *map(rng.choice, (integers, scenarios, dates, integers)),
        )
        for n in range(900)
    ]


def _generate_payloads(rng):
    numbers = [7] * 30 + [
        *INTEGER_TEXTS,
        INT_MAX + 1,
        LONG_MAX + 1,
        7.5,
        7.0,
        True,
        [7],
        {"n": 7},
    ]
    scenarios = [*SCENARIOS, None, 7, True, ["web"], "x" * 256]

    def build_body():
        key = {
            "activityId": rng.choice(numbers),
            "scenario": rng.choice(scenarios),
            "date": rng.choice(DATE_TEXTS + ["2024-02-29"] * 20),
        }
        return json.dumps({"counter": rng.choice(numbers), "id": key, "extra": [{}]})

    malformed = [
        None,
        "",
        "7",
        "null",
        "[]",
        "{}",
        '{"id":7}',
        '{"id":{}}',
        f"[{build_body()}]",
        "text",
    ]
    malformed += [
        build_body()[:-1],
        build_body() + "}",
        build_body() + " x",
        build_body() + build_body(),
        f"{build_body()},{build_body()}",
    ]
    bodies = malformed + [build_body() for _ in range(400)]
    return _add_duplicates(
        rng, [(n, datetime(2024, 7, 1), body) for n, body in enumerate(bodies)]
    )


def _generate_changes(rng, counters):
    ops = ["save"] * 9 + ["delete"] * 5 + ["SAVE", "delete ", None]
    rows = [
        (
            n,
            datetime(2024, 7, 1, 0, 0, rng.randint(0, 3)),
            rng.choice(ops),
            *_generate_corrupted_key(rng, counters),
            rng.choice([2, 4, 40, 0, None]),
        )
        for n in range(300)
    ]
    latest_timestamp = datetime(2024, 7, 2)
    rows += [(300, latest_timestamp, "delete", 5, "web", date(2023, 12, 31), None)]
    rows += [(301, latest_timestamp, "save", 13, "web", day(0), INT_MIN)]
    return _add_duplicates(rng, rows)


def _generate_increments(rng, counters):
    # The second range covers the start of daylight saving time in the test session's time zone.
    start_times = [datetime(2024, 6, 27), datetime(2024, 3, 9, 2, 30)]
    rows = []
    for n in range(500):
        activity_id, scenario, _ = _generate_corrupted_key(rng, counters)
        offset = timedelta(
            days=rng.randint(0, 14), microseconds=rng.choice([-1, 0, 0, 1])
        )
        occurred_at = rng.choice(start_times) + offset
        received_at = occurred_at + timedelta(hours=rng.choice([0, 1, 30]))
        amount = _randomly_nullify(rng, rng.choice([0, 1, 3, 30, -30, INT_MAX]))
        rows.append(
            (
                n,
                activity_id,
                scenario,
                _randomly_nullify(rng, occurred_at),
                received_at,
                amount,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_events(rng):
    def build_event(event_id):
        event_time = datetime(
            2024, 1, rng.choice([*range(1, 25), 9, 9, 9, 9]), rng.choice([0, 23])
        )
        values = (event_time, rng.randint(1, 3), rng.choice(["view", "View", ""]))
        return event_id, *(_randomly_nullify(rng, value) for value in values)

    return _add_duplicates(rng, [build_event(event_id) for event_id in range(400)])
