"""A small synthetic study made of edge cases: ties, duplicates, boundary values and nulls."""

import json
import random
from datetime import date, timedelta

from tests.support import local, utc, write_tables

TAGS = [
    "0000000A",
    "0000000a",
    " 0000000A",
    "71E20345",
    "",
    "NA",
    "é",
    "\U0001f426",
    "Ａ",
]
NODES = ["004512", "71e203", "NA", "", 'a,"b"', " c ", "<d&e>"]
# Detections cluster around the report's day and daylight boundaries, and both DST transitions.
ANCHOR_TIMES = [
    local(text)
    for text in (
        "2023-03-12 01:00",
        "2023-05-31 12:00",
        *(f"2023-06-{day} 12:00" for day in range(12, 20)),
        "2023-06-18 00:00",
        "2023-06-19 05:30",
        "2023-06-19 20:30",
        "2023-06-20 00:00",
        "2023-06-20 09:00",
        "2023-07-09 23:00",
        "2023-11-05 01:00",
    )
]


def write_edge_case_study(output_dir, seed):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def make_detection(tag):
        anchors = ANCHOR_TIMES[: len(ANCHOR_TIMES) - TAGS.index(tag) // 2 * 2]
        timestamp = rng.choice(anchors) + timedelta(
            minutes=30 * rng.randint(-4, 4) + rng.choice([0, 0, 0, 2, 4]),
            microseconds=rng.choice([0, 0, 0, -1, 1]),
        )
        is_stationary = TAGS.index(tag) % 3 == 1
        rssi = -70.0 - rng.choice([0, 1] if is_stationary else [0, 0, 5.5, 20])
        return (
            timestamp,
            maybe_null(rng.randint(1, 2)),
            tag,
            rssi,
            rng.choice(NODES[:2] if is_stationary else NODES),
        )

    def make_detections(n):
        return [
            make_detection(tag)
            for tag in rng.choices(TAGS, [4] + [1] * (len(TAGS) - 1), k=n)
        ]

    def make_roster_entry(row_index):
        tag, force_deployed = (
            (TAGS[row_index], True)
            if row_index < 8
            else (maybe_null(rng.choice(TAGS)), False)
        )
        deploy_dates = [
            date(2023, 3, 12),
            date(2023, 6, 13),
            date(2023, 6, 16),
            date(2023, 6, 19),
        ]
        recovery_times = [
            "2023-06-16 12:00",
            "2023-06-19 5:30",
            "2023-11-05 1:30",
            "lost",
            "",
            None,
        ]
        return {
            "roster_row": row_index,
            "station_id": rng.randint(1, 5),
            "tag_id": tag,
            "deploy_date": rng.choice(
                deploy_dates
                if force_deployed
                else [*deploy_dates, date(2022, 12, 31), None]
            ),
            "deploy_time": maybe_null(
                rng.choice(["2:30", "11:30", "12:00", "05:30", "noon"])
            ),
            "longitude": maybe_null(-78.0 + rng.randint(0, 3) / 1024),
            "latitude": maybe_null(39.0),
            "species": maybe_null(rng.choice(["AAAA", "aaaa", "", "a/b"])),
            "nest_id": maybe_null(rng.choice(["007", "7"])),
            "est_fledge_date": maybe_null(date(2023, 6, 15)),
            "recovered_on": None if force_deployed else rng.choice(recovery_times),
        }

    def make_health_report():
        node = rng.choice([*NODES, "deaf"])
        lon = -78.0 + (len(node) + rng.choice([0, 0, 0, 1 / 16])) / 1024
        lon, lat = rng.choice(
            [(lon, 39.0)] * 20 + [(0.0, 0.0), (0.0, 39.0), (500.0, 39.0)]
        )
        timestamp = utc("2023-07-10") - timedelta(hours=72 * rng.randint(-1, 25))
        file_name = f"s.node-health.2023-0{rng.randint(4, 7)}-01.csv"
        return (
            *map(maybe_null, (timestamp, node, lon, lat, rng.choice([3.5, 4.0]))),
            file_name,
            1,
        )

    def to_csv_line(timestamp, radio, tag, rssi, node):
        return f"{timestamp:%Y-%m-%dT%H:%M:%S.%fZ},{radio or 'NA'},{tag},{rssi},{node.split(',')[0]},1"

    stored_rows = list(dict.fromkeys(make_detections(2500)))
    file_names = [f"s.raw.2023-06-{day:02}.csv" for day in (1, 2, 5, 9, 31)]
    flags = [1, 1, 1, 1, 0, 2, None]
    raw_rows = [
        (
            *map(maybe_null, row),
            rng.choice(flags),
            rng.choice(file_names),
            rng.randint(1, 2),
        )
        for row in rng.choices(make_detections(500) + stored_rows[:200], k=3000)
    ]
    file_contents = {
        name: "\r\n".join(
            ["header", *(to_csv_line(*row) for row in make_detections(40))]
        )
        for name in file_names
    }
    file_contents |= {"_s.raw": None, "s.gps-raw.2023-06-07": "", "boot": "é", "": "x"}
    file_contents |= {"s.node-health": "﻿Latitude,NodeId\n1,007\n\ninf,NA"}
    manifest = json.dumps(
        {
            "files": {
                "data": [{"id": maybe_null("1"), "name": n} for n in file_contents] * 2
            }
        }
    )
    west, east = -78.0, -78.0 + 5 / 1024
    boundary = [[west, 38.0], [east, 38.0], [east, 40.0], [west, 40.0], [west, 38.0]]
    return write_tables(
        output_dir,
        detection_store=stored_rows + stored_rows[:100],
        raw_detections=raw_rows,
        tag_roster=[make_roster_entry(row_index) for row_index in range(40)],
        node_health=[make_health_report() for _ in range(400)],
        node_map=[
            (n, i % 2, west + i / 1024, 39 + i * i / 4096)
            for i, n in enumerate(NODES[1:])
        ],
        study_areas=[(1, 1, None, [boundary]), (2, 1, "", [boundary[::-1]])],
        stations=[
            (1, "sound", -78.0, 39.0),
            (2, "swapped", 39.0, -78.0),
            (3, "half typed", None, 1.0),
            (4, "sunny at local midnight", 110.0, 0.0),
        ],
        file_manifests=[
            (i, i % 2, ANCHOR_TIMES[i], body)
            for i, body in enumerate([manifest] * 3 + ["{", None])
        ],
        landed_files=[
            (f"{prefix}{file_names[0]}", ANCHOR_TIMES[9], 0)
            for prefix in ("", "data/raw/", "gps/")
        ],
        station_downloads=[(name, 1, body) for name, body in file_contents.items()],
        field_files=[
            (f"empty.{suffix}", 1, "") for suffix in ("kml", "geojson", "csv")
        ],
        field_checks=[
            (
                i,
                *map(
                    maybe_null,
                    (rng.choice(TAGS), date(2023, 6, rng.randint(12, 19)), i % 2 == 0),
                ),
            )
            for i in range(80)
        ],
    )
