"""End-to-end tests on a hand-computed example, from raw files through the CLI to the published CSV."""

import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from rezone.cli import build_parser, main
from rezone.plans.importing import Archive, import_archive
from rezone.sources.archive import scan_crosswalk
from rezone.sources.tables import read_table
from tests.support import assert_same_table, make_box_ring, rows

# All figures are synthetic.
RESULT_SHEET = """\n\n\n\n
Wahlkreis;;Land;Wahlberechtigte;Wähler;Ungültige;Gültige;CDU;;CSU;SPD;BP;Zentrum
Nr;Name;;;;Zweitstimmen;;Erststimmen;Zweitstimmen;;;;
1;NORD-WEST;X;1000;800;10;790;77;400;50;339;;1
2;SÜD;X;2000;1500;20;1480;;700;0;600;180;
3;MITTE;X;500;400;;400;;;;400;;
4;INSEL;X;120;100;0;100;;;;100;;
901;SUMME;X;3620;2800;30;2770;;1100;50;1439;180;1
"""
OFFICIAL_SHEET = """\n\n\n
Wkr-Nr.;Land;Wahlkreisname;Wahlberechtigte (gesamt);Wählende;Wählende per Brief;Gültig;Ungültig;Gültig;CDU;SPD
;;;;;;Erststimmen;Zweitstimmen;Zweitstimmen;Zweitstimmen;Zweitstimmen
10;X;Alpha;700;510;90;498;10;500;200;300
901;X;Summe;700;510;90;498;10;500;200;300
"""
OVERLAPS = [
    (1, 10, 1949, 0.25),
    (1, 20, 1949, 0.75),
    (2, 20, 1949, 0.99),
    (2, 30, 1949, 0.01),
    (3, 10, 1949, 1.0),
]
HEADER = "period,target_id,zone_name,party,votes,share,eligible,voters,valid,invalid,source_ids,weights"
GERMAN_HEADER = (
    "jahr,wahlkreis_nr,wahlkreis_name,partei,stimmen,anteil,wahlberechtigte,waehlende,gueltige,ungueltige,"
    "keys_hist,fractions"
)
EXPECTED_SERIES_LINES = [
    '1953,10,Alpha,spd,387,81.13,600,480,478,2,"1, 3","0.2, 0.8"',
    '1953,10,Alpha,union,90,18.83,600,480,478,2,"1, 3","0.2, 0.8"',
    '1953,20,Beta,union,592,50.08,1568,1198,1182,15,"1, 2","0.43, 0.57"',
    '1953,20,Beta,spd,487,41.22,1568,1198,1182,15,"1, 2","0.43, 0.57"',
    '1953,20,Beta,bp,102,8.66,1568,1198,1182,15,"1, 2","0.43, 0.57"',
    "2021,10,Alpha,spd,300,60.0,700,510,500,10,NA,NA",
    "2021,10,Alpha,union,200,40.0,700,510,500,10,NA,NA",
]


def build_geojson_layer(*strips):
    """Build a GeoJSON layer of strips from (west, east, properties) tuples, with longitudes in 1/64 degree."""
    features = [
        {
            "properties": properties,
            "geometry": {
                "type": "Polygon",
                "coordinates": [make_box_ring(west / 64, 50, east / 64, 51)],
            },
        }
        for west, east, properties in strips
    ]
    return json.dumps({"type": "FeatureCollection", "features": features}).encode()


def read_published_lines(output_dir, header=HEADER):
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(output_dir, "series_csv").glob("part-*"))
    ]
    assert {lines[0] for lines in files} == {header}
    return [line for lines in files for line in lines[1:]]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("archive-1999")
    targets = [
        (-10, 4, 10, "Alpha", "01"),
        (4, 19, 20, "Beta", 9),
        (19, 20, 30, "Gamma", "10"),
    ]
    points = [(-5, 40), (2, 25), (4, 75), (10, 99), (19.5, 1), (25, 7), (3, "withheld")]
    overlaps = "".join(
        f"{source}\t{target}\t9\t{fraction}\t0\tx\n"
        for source, target, _, fraction in OVERLAPS
    )
    files = {
        "sheets/btw1953_kerg.csv": RESULT_SHEET.encode("cp1252"),
        "sheets/btw1953_notes.csv": RESULT_SHEET.encode("cp1252"),
        "official/restated.csv": OFFICIAL_SHEET.encode(),
        "boundaries/wkr1949.geojson": build_geojson_layer(
            (-10, 0, {"id": 3}), (0, 10, {"id": 1}), (10, 20, {"id": "2"}), (0, 1, {})
        ),
        "targets/today.geojson": build_geojson_layer(
            *(
                (w, e, {"wkr_id": n, "name": name, "bl": s})
                for w, e, n, name, s in targets
            )
        ),
        "crosswalks/overlaps_1949_2025.tsv": f"a\tb\tpeople\tfraction\terror\tnote\n{overlaps}".encode(),
        "points/census.csv": (
            "lon,lat,population\n" + "".join(f"{x / 64},50.5,{n}\n" for x, n in points)
        ).encode(),
        "glossary/parties.tsv": b"code\tprinted\nbp\tBP\n",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content)
    main(
        [
            "import",
            f"{root}/tables",
            *(f"--{folder.name}={folder}" for folder in list(root.iterdir())),
        ]
    )
    return f"{root}/tables"


def test_publish_from_existing_crosswalk_overwrites_previous_output(
    spark, data_dir, small_dir, tmp_path
):
    main(["publish-series", small_dir, str(tmp_path)])
    main(["publish-series", data_dir, str(tmp_path)])
    assert read_published_lines(tmp_path) == EXPECTED_SERIES_LINES
    assert spark.read.parquet(f"{tmp_path}/series").count() == len(
        EXPECTED_SERIES_LINES
    )


def test_rebuild_from_boundaries_produces_same_series(spark, data_dir, tmp_path):
    main(
        [
            "rebuild-series-from-boundaries",
            data_dir,
            str(tmp_path),
            "--vintages-per-pass",
            "1",
        ]
    )
    assert read_published_lines(tmp_path) == EXPECTED_SERIES_LINES
    assert rows(scan_crosswalk(spark, f"{tmp_path}/crosswalks")) == OVERLAPS


def test_publish_with_german_header_and_no_reports_or_census(spark, data_dir, tmp_path):
    ignore_unused = shutil.ignore_patterns(
        "zone_reports.*", "population_points.*", "source_zones.*"
    )
    shutil.copytree(data_dir, tmp_path / "tables", ignore=ignore_unused)
    main(
        [
            "publish-series",
            f"{tmp_path}/tables",
            str(tmp_path),
            "--csv-header",
            "german",
        ]
    )
    assert read_published_lines(tmp_path, GERMAN_HEADER) == EXPECTED_SERIES_LINES


@pytest.mark.parametrize(
    "command, option, text, value",
    [
        ("flag-slivers", "min_area", "2.5", 2.5),
        ("restate-on-old-boundaries", "vintage", "1990", 1990),
        ("pivot-party-votes", "parties", "union,spd", ("union", "spd")),
        (
            "refresh-corrected-estimates",
            "since",
            "2025-02-01",
            datetime(2025, 2, 1, tzinfo=UTC),
        ),
    ],
)
def test_cli_options_are_parsed_as_declared_type(command, option, text, value):
    parsed = build_parser().parse_args(
        [command, "in", "out", f"--{option.replace('_', '-')}", text]
    )
    assert getattr(parsed, option) == value


def test_job_without_custom_output_writes_parquet(spark, data_dir, tmp_path):
    main(["prepare-crosswalk", data_dir, str(tmp_path)])
    late_joining_state_df = spark.read.parquet(f"{tmp_path}/prepare_crosswalk").where(
        "target_id = 30"
    )
    assert rows(late_joining_state_df) == [(1957, 2, 30, 1.0), (1961, 2, 30, 1.0)]


def test_import_quarantines_invalid_features(spark, data_dir):
    assert rows(spark.read.parquet(f"{data_dir}/rejected_source_zones.parquet")) == [
        ("wkr1949.geojson", 4, "no_id")
    ]
    assert rows(spark.read.parquet(f"{data_dir}/party_glossary.parquet")) == [
        ("bp", "BP")
    ]


def test_import_does_not_overwrite_existing_tables(spark, data_dir):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        import_archive(spark, Archive(), data_dir)


def test_import_raises_on_duplicate_target_ids(spark, tmp_path):
    (tmp_path / "today.geojson").write_bytes(
        build_geojson_layer((0, 1, {"wkr_id": 1}), (1, 2, {"wkr_id": 1}))
    )
    with pytest.raises(ValueError, match="distinct numbers"):
        import_archive(
            spark, Archive(targets=f"{tmp_path}/today.geojson"), f"{tmp_path}/tables"
        )


def test_import_drops_z_coordinates_and_quarantines_projected_target_zones(
    spark, tmp_path
):
    geojson = json.loads(build_geojson_layer((0, 64, {"id": 1, "wkr_id": 1}))) | {
        "crs": {"properties": {"name": "EPSG:25832"}}
    }
    for vertex in geojson["features"][0]["geometry"]["coordinates"][0]:
        vertex.append(310.0)
    path = tmp_path / "wkr1965.geojson"
    path.write_text(json.dumps(geojson))
    import_archive(
        spark, Archive(boundaries=str(path), targets=str(path)), f"{tmp_path}/tables"
    )

    assert spark.read.parquet(
        f"{tmp_path}/tables/source_zones.parquet"
    ).first().geometry == [[make_box_ring(0, 50, 1, 51)]]
    assert (
        spark.read.parquet(f"{tmp_path}/tables/rejected_target_zones.parquet")
        .first()
        .status
        == "not_degrees"
    )


def test_charts_use_federal_parties_after_import(spark, data_dir, tmp_path):
    main(["export-zone-chart-series", data_dir, str(tmp_path)])
    charts_df = spark.read.json(f"{tmp_path}/zone_charts").where("target_id = 10")
    assert rows(charts_df.selectExpr("series.party")) == [(["spd", "union"],)]


def test_rules_file_adds_election(spark, tmp_path):
    rules = {
        "elections": {"2029": [2029]},
        "aliases": [["zentrum", "bp"]],
        "yearly_layouts": {
            "2029": {"encoding": "utf-8", "preamble_lines": 1, "header_rows": 2}
        },
        "official_period": 2033,
    }
    sheet = RESULT_SHEET[4:].replace("Nr;Name;;", "Nr;Name;;Zweitstimmen")
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    (tmp_path / "btw2029_kerg.csv").write_bytes(sheet.encode())
    (tmp_path / "official.csv").write_bytes(OFFICIAL_SHEET.encode())
    (tmp_path / "2029.tsv").write_text("old\tnew\tfraction\n1\t10\t1\n")
    file_names = {
        "rules": "rules.json",
        "sheets": "btw2029_kerg.csv",
        "official": "official.csv",
        "crosswalks": "2029.tsv",
    }
    main(
        [
            "import",
            f"{tmp_path}/tables",
            *(f"--{option}={tmp_path / name}" for option, name in file_names.items()),
        ]
    )
    main(["publish-series", f"{tmp_path}/tables", f"{tmp_path}/out"])
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/series"), "period", "party", "votes"
    ) == [
        (2029, "bp", 1),
        (2029, "spd", 339),
        (2029, "union", 450),
        (2033, "spd", 300),
        (2033, "union", 200),
    ]


def test_boundary_layers_round_trip_through_export_and_import(
    spark, medium_dir, tmp_path
):
    main(["export-boundary-layers", medium_dir, str(tmp_path)])
    layers_dir = f"{tmp_path}/boundary_layers"
    import_archive(
        spark, Archive(boundaries=layers_dir, targets=layers_dir), f"{tmp_path}/tables"
    )

    valid_sources_df = read_table(spark, medium_dir, "source_zones").where(
        "source_id IS NOT NULL AND size(geometry) > 0"
    )
    assert rows(valid_sources_df.select("srid").distinct()) == [(4326,), (25832,)]
    for name, expected_df in (
        ("source_zones", valid_sources_df),
        ("target_zones", read_table(spark, medium_dir, "target_zones")),
    ):
        assert_same_table(
            read_table(spark, f"{tmp_path}/tables", name).toArrow(),
            expected_df.toArrow(),
        )


def test_import_quarantines_invalid_geojsonl_lines(spark, tmp_path):
    valid_line, unknown_srid_line = map(
        json.dumps,
        json.loads(
            build_geojson_layer((0, 64, {"id": 4}), (0, 1, {"id": 5, "srid": 3857}))
        )["features"],
    )
    (tmp_path / "wkr1990.geojsonl").write_text(
        f"{valid_line}\n\n{unknown_srid_line}\nnot json\n"
    )
    import_archive(
        spark, Archive(boundaries=f"{tmp_path}/wkr1990.geojsonl"), f"{tmp_path}/tables"
    )
    assert rows(
        read_table(spark, f"{tmp_path}/tables", "source_zones"), "vintage", "source_id"
    ) == [(1990, 4)]
    rejected_df = spark.read.parquet(f"{tmp_path}/tables/rejected_source_zones.parquet")
    assert rows(rejected_df, "status") == [("unknown_srid",), ("unreadable",)]


@pytest.mark.parametrize("option", ["sheets", "official", "boundaries", "targets"])
def test_import_raises_on_path_without_matching_files(spark, tmp_path, option):
    (tmp_path / "notes.txt").write_text("nothing to import")
    with pytest.raises(FileNotFoundError, match="No file in"):
        import_archive(spark, Archive(**{option: str(tmp_path)}), f"{tmp_path}/tables")
