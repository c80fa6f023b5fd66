"""A small synthetic dataset dominated by dirty data, ties and boundary cases.

All data is generated for the tests, including the deliberately malformed files.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import count, product
from random import Random

import numpy as np

from rezone.functions.projection import to_metres
from rezone.rules import BALLOTS, MAIN_PARTIES
from tests.support import make_box_ring, generate_star_ring

FIRST_ID = 5_000_000_001
STEP = 1 / 256
CALENDAR = [
    (1949, 1949),
    (1949, 1953),
    (1949, 1957),
    (1965, 1965),
    (1990, 1990),
    (1990, 1998),
]
CALENDAR += [(2013, 2013), (2013, 2017), (2021, 2021)]
NAMES = [
    "NORD-WEST (STADT) II",
    " süd  ",
    "Café – 5%",
    "",
    "Große|Æø",
    'a;b "c"',
    "3ER-ECK",
    "x\ty",
    None,
]
PARTIES = [
    *MAIN_PARTIES,
    "akv",
    "sakr",
    "sakrs",
    "waldow",
    "Anker",
    "",
    "ä'\\${x}",
    None,
]
START = datetime(2025, 2, 8, tzinfo=UTC)


def _cell_box(west, south, east, north):
    return make_box_ring(
        9 + west * STEP, 50 + south * STEP, 9 + east * STEP, 50 + north * STEP
    )


def _project_to_metres(geometry):
    return [
        [
            np.column_stack(to_metres(*np.array(ring).T)).round(2).tolist()
            for ring in rings
        ]
        for rings in geometry
    ]


def _targets():
    geometries = [
        [[_cell_box(x, y, x + 4, y + 4)]] for x, y in product((0, 4, 8), (0, 4))
    ]
    geometries[0][0] += [_cell_box(1, 1, 2, 2)[::-1], _cell_box(2.5, 2.5, 3, 3)]
    geometries[3] += [[_cell_box(1, 1, 2, 2)]]
    geometries += [[[_cell_box(12, 8, 13, 9)[::-1]]], [[_cell_box(40, 40, 41, 41)]]]
    states = ["01", "09", "10", "11", None, "01", "16", "05"]
    return [
        (FIRST_ID + n, NAMES[n] or 'NA, "quoted"', state, 4326, geometry)
        for n, (state, geometry) in enumerate(zip(states, geometries))
    ]


def _sources(rng):
    features = []
    for vintage in (1949, 1965, 1990, 2013, 2021):
        id_offsets = (
            rng.sample(range(6), 6)
            if vintage == 2013
            else [1, 0, 2, 3, 4, 5] if vintage == 1965 else range(6)
        )
        zones = [
            (
                FIRST_ID + id_offset,
                [
                    [
                        _cell_box(x, y, x + rng.choice((3, 4, 5)), y + 4)[
                            :: rng.choice((1, -1))
                        ]
                    ]
                ],
            )
            for id_offset, (x, y) in zip(id_offsets, product((0, 4, 8), (0, 4)))
        ]
        zones += [
            zones[0],
            (zones[1][0], [[_cell_box(3, 5, 6, 6)], [_cell_box(7, 7, 7.1, 7.1)]]),
            (FIRST_ID + 7, None),
        ]
        zones += [
            (None, [[_cell_box(12, 0, 14, 4)]]),
            (FIRST_ID + 8, []),
            (None, [[_cell_box(2, 2, 2.2, 2.2)]]),
        ]
        zones += [
            (
                FIRST_ID + 6,
                [[generate_star_ring(rng, 9 + 6 * STEP, 50 + 4 * STEP, 3 * STEP, 120)]],
            )
        ]
        for source_id, geometry in zones:
            use_metres = vintage == 1965 and geometry
            features.append(
                (
                    vintage,
                    source_id,
                    *(
                        (25832, _project_to_metres(geometry))
                        if use_metres
                        else (4326, geometry)
                    ),
                )
            )
    features.append((1976, FIRST_ID, 4326, None))
    return [
        (feature_id, *feature) for feature_id, feature in enumerate(features, FIRST_ID)
    ]


def _points(rng):
    coords = [
        (9 + x * STEP / 2, 50 + y * STEP / 2)
        for x, y in product(range(-1, 28), range(-1, 19))
        if x
    ]
    coords += [
        (9 + rng.uniform(3, 5) * STEP, 50 + rng.uniform(3, 5) * STEP)
        for _ in range(120)
    ]
    coords += [coords[150]] * 300 + [
        (9.3, 50.3),
        (-20.0, 80.0),
        (40.0, 5.0),
        (0.0, 0.0),
        (50.0, 9.0),
    ]
    coords += [(None, 50.0), (9.0, None), (float("nan"), 50.0), (9.0, float("nan"))]
    counts = [None, -1, 0, 1, 3, 9, 10, 40, 3_000_000_000]
    return [
        (
            point_id,
            *coord,
            rng.choice(counts),
            rng.choice(counts),
            rng.choice((None, 1, 1, FIRST_ID)),
        )
        for point_id, coord in zip(rng.sample(range(-50, 5_000), len(coords)), coords)
    ]


def _generate_overlaps(rng):
    overlaps = [
        (FIRST_ID + rng.randrange(9), FIRST_ID + rng.randrange(10), vintage, fraction)
        for vintage in (1949, 1953, 1965, 1990, 1995, 2013, 2021)
        for fraction in rng.choices(
            (0.0, 0.001, 0.05, 0.1, 0.125, 0.25, 0.7, 1.0), k=30
        )
    ]
    return [
        *overlaps,
        *overlaps[::7],
        (9, 77, 1990, 0.0),
        (9, 78, 1990, 0.999),
        (10, 78, 1990, 0.001),
    ]


def _generate_reports(rng):
    reports, report_ids = [], count(FIRST_ID)
    source_ids = [9, 10, *range(FIRST_ID, FIRST_ID + 10)]
    for period, source_id, ballot in product(
        [1995, *(period for _, period in CALENDAR)], source_ids, BALLOTS
    ):
        for _ in range(rng.choice((0, 1, 1, 1, 2, 3))):
            entries = [
                {
                    "party": party,
                    "votes": rng.choice((None, -3, 0, 1, 100, 100, rng.randrange(400))),
                }
                for party in rng.choices(PARTIES, k=10)
            ]
            totals = [
                rng.choice((None, 0, 800, 800, 800, 3_000_000_000, rng.randrange(900)))
                for _ in range(4)
            ]
            party_votes = rng.choice([entries] * 12 + [None, [], [None, *entries]])
            event_time = START + timedelta(hours=rng.choice((0, 24, 47, 48, 50.5)))
            arrival_time = event_time + timedelta(
                seconds=rng.choice((-0.5, 0, 3600, 3600.5, 200_000))
            )
            name = rng.choice(NAMES)
            reports.append(
                (
                    next(report_ids),
                    period,
                    source_id,
                    name,
                    ballot,
                    *totals,
                    party_votes,
                    event_time,
                    arrival_time,
                )
            )
    return reports + reports[::9]


def _format_csv_line(cells):
    return ";".join(
        '"' + cell.replace('"', '""') + '"' if {";", '"'} & set(cell) else cell
        for cell in cells
    )


def _generate_sheet_rows(rng, num_values, keys):
    dirty_values = [
        "",
        "",
        " 17 ",
        "-0",
        "-4",
        "0",
        "1.234",
        "1 020",
        "-",
        "  ",
        "+5",
        "1234567890",
        "007",
    ]
    rows = [
        [
            *key,
            *(
                (
                    rng.choice(dirty_values)
                    if rng.random() < 0.2
                    else str(rng.randrange(900))
                )
                for _ in range(num_values)
            ),
        ]
        for key in keys
    ]
    return [
        *map(_format_csv_line, rows),
        ";;;",
        "",
        "* Fußnote",
        _format_csv_line(rows[0]),
        _format_csv_line(rows[1][:6]),
    ]


def _generate_yearly_sheet(rng, period):
    labels = [
        "Wahlberechtigte",
        "Wähler",
        "Ungültige Stimmen",
        "Gültige",
        "A K V",
        "SAKR",
        "SAKRS",
        "Funke",
    ]
    labels += [
        *rng.sample(["DIE LERCHE", 'Kreis "Mühlen"; e.V.', "Crêpe 7%", "Waldow"], 2),
        "Übrige",
    ]
    header = [("Nr", "", ""), ("Gebiet", "", ""), ("gehört zu", "", "")]
    if period < 2005:
        header = [
            ("Wahlkreis", "Nr"),
            ("", "Name"),
            ("Land", ""),
            *((label, "") for label in labels[:2]),
            ("", ""),
        ]
    for label in labels[0 if period >= 2005 else 2 :]:
        if period >= 2005:
            header += [
                (label, "Erststimmen", "Endgültig"),
                ("", "", "Vorperiode"),
                ("", "Zweitstimmen", "Endgültig"),
            ]
        else:
            header += (
                [(label, "")]
                if period == 1949
                else [(label, "Erststimmen"), ("", "Zweitstimmen")]
            )
    keys = [
        (str(n), rng.choice(NAMES) or "", rng.choice(("1", "1", "1", "")))
        for n in (1, 2, 3, 4, 5, 6, 2)
    ]
    keys += [(" 7 ", "Sieben", "1"), ("0", "Null", "1"), ("x8", "Acht", "1")]
    keys += (
        [("1", "L", "99"), ("99", "BUNDESGEBIET ", "")]
        if period >= 2017
        else [("900", "L", ""), ("999", "", "")]
    )
    preamble = ["# Zählung €–", "", ";", '"offen', ""][: 2 if period == 2021 else 5]
    lines = [
        *preamble,
        *map(_format_csv_line, zip(*header)),
        *_generate_sheet_rows(rng, len(header) - 2, keys + keys[-1:]),
    ]
    line_ending = rng.choice(("\n", "\r\n"))
    encoding = (
        "cp1252" if period <= 1990 else "latin-1" if period < 2017 else "utf-8-sig"
    )
    content = (
        line_ending.join(lines) + rng.choice(("", line_ending, line_ending * 2))
    ).encode(encoding, errors="replace")
    return content.replace(b"Sieben", b"Sie\x81ben")


def _generate_result_sheets(rng):
    periods = (1949, 1953, 1957, 1957, 1965, 1990, 1995, 2013, 2017, 2021, 2025)
    files = [
        (f"btw{period}_kerg.csv", FIRST_ID, _generate_yearly_sheet(rng, period))
        for period in periods
    ]
    files += [
        ("btw1998_kerg.csv", FIRST_ID, b""),
        ("btw1953_kerg.csv", 9, b"\n"),
        ("btw2017_kerg.csv", 9, b"a\n" * 6),
    ]
    files += [
        (name, 77, files[1][2])
        for name in ("btw1953_kerg.csv.bak", "BTW1953_kerg.csv", "btw1953_kerg.csv\n")
    ]
    return [
        (100 - n, name, first_id, START + timedelta(days=n % 3), content)
        for n, (name, first_id, content) in enumerate(files)
    ]


def _generate_official_sheets(rng):
    labels = [
        "Wkr-Nr.",
        "Land",
        "Wahlkreisname",
        "Wahlberechtigte (alle)",
        "Wahlberechtigte Ost",
        "",
        "Wählende",
    ]
    ballot_labels = [
        "Wählende per Brief",
        "Ungültig",
        "Gültig",
        "AKV",
        "S A K R",
        "Funke",
        "Café für 1 €",
        "Liste (neu)",
    ]
    header = [(label, "") for label in labels] + list(
        product(ballot_labels, ("Erststimmen", "Zweitstimmen"))
    )
    keys = [
        (str(number), "01", rng.choice(NAMES) or "")
        for number in (1, 2, 3, 3, 5, 30, 900)
    ]
    lines = [
        "#",
        "",
        "",
        "",
        *map(_format_csv_line, zip(*header)),
        *_generate_sheet_rows(rng, len(header) - 3, keys),
    ]
    return [(1, FIRST_ID, "\r\n".join(lines).encode("utf-8-sig")), (2, 9, b"")]


def _generate_boundary_files():
    def make_feature(zone_id, geometry_type, coordinates):
        return {
            "properties": {"id": zone_id},
            "geometry": {"coordinates": coordinates, "type": geometry_type},
        }

    square = make_box_ring(0, 0, 4, 4)
    bowtie = [[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]
    pentagram = [[0, 0], [2, 6], [4, 0], [-1, 4], [5, 4], [5, 4], [0, 0]]
    self_touching = [[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]
    features = [
        make_feature(zone_id, "Polygon", [square])
        for zone_id in (1, "002", 30, None, "x", -1, 1.5, 1234567890, "")
    ]
    features += [
        make_feature(
            1, "MultiPolygon", [[square, bowtie], [pentagram], [self_touching]]
        ),
        make_feature(3, "Polygon", []),
    ]
    features += [
        make_feature(3, "Polygon", [square[:4]]),
        make_feature(3, "Polygon", [square[:4], square[:3]]),
    ]
    features += [
        make_feature(3, "LineString", square),
        make_feature(3, "MultiPolygon", [[]]),
        make_feature(3, "Polygon", [[]]),
    ]
    features += [make_feature(4, "Polygon", [[[1, 1]] * 4])]
    features += [{"properties": {"id": 3}, "geometry": None}, {"properties": None}]
    full_geojson = json.dumps({"type": "FeatureCollection", "features": features})
    projected_geojson = json.dumps(
        {"features": features[:3], "crs": {"properties": {"name": "EPSG::25832"}}},
        indent=1,
    )
    contents = [
        full_geojson,
        projected_geojson,
        full_geojson[:-1],
        full_geojson[:200],
        "",
        "[]",
        '{"features": []}',
        '{"features": 3}',
        "{}",
        full_geojson,
    ]
    return [
        (
            n,
            "v1_19490.geojson" if n < 9 else "wkr2021.geojson",
            FIRST_ID,
            START + timedelta(days=n // 2),
            content,
        )
        for n, content in enumerate(contents)
    ]


def generate_edge_case_tables(seed=1):
    rng = Random(seed)
    return {
        "target_zones": _targets(),
        "source_zones": _sources(rng),
        "population_points": _points(rng),
        "zone_overlaps": _generate_overlaps(rng),
        "zone_reports": _generate_reports(rng),
        "result_sheets": _generate_result_sheets(rng),
        "official_sheets": _generate_official_sheets(rng),
        "boundary_files": _generate_boundary_files(),
        "election_calendar": CALENDAR,
        "party_aliases": [
            (9, "sakrs", "anker"),
            (2, "akv", "anker"),
            (5, "sakr", "anker"),
            (11, "ldo", "lerche"),
        ]
        + [(12, "dielerche", "lerche"), (20, "'\\${x}", "funke")],
        "party_glossary": [
            ("sakr", "Ö"),
            ("sakr", "Z"),
            ("sakr", "Z"),
            ("crepe_7", None),
            ("nie", 'Nie\t"da"'),
        ],
    }
