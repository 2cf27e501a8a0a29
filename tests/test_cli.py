"""End-to-end CLI tests of the study workflow, using synthetic station files."""

import json
from datetime import date

import pytest

from radiotrace.cli import main
from radiotrace.plans.reports import read_report
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import read_published
from tests.support import assert_rows

REPORT_DAY = date(2024, 6, 3)
ROSTER_CSV_TEMPLATE = """tag_id,date,time,species,recovered_on
00000071,2024-06-01,8:00,WREN,{}
1E500000,2024-06-01,8:00,LARK,
"""
HEALTH_HEADER = "NodeId,Latitude,Longitude\n"


def make_raw_csv(*pings):
    lines = [
        f"2024-06-02 {time}:00,1,00000071,{rssi},{node},1" for time, node, rssi in pings
    ]
    return "\n".join(["Time,RadioId,TagId,TagRSSI,NodeId,Validated", *lines])


@pytest.fixture
def study_files(tmp_path):
    square = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
    contents = {
        "raw/s.raw.2024-06-02.csv": make_raw_csv(
            ("12:00", "004500", -90), ("14:00", "004500", -80)
        ),
        "roster/tags.csv": ROSTER_CSV_TEMPLATE.format(""),
        "health/s.node-health.2024-05-01.csv": HEALTH_HEADER
        + "004500,1,1.5\n7e7000,9,9\n",
        "health/s.node-health.2024-04-01.csv": HEALTH_HEADER + "004500,9,9\n",
        "areas/site.geojson": json.dumps(
            {"features": [{"geometry": {"type": "Polygon", "coordinates": square}}]}
        ),
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


@pytest.fixture
def project(spark, study_files, tmp_path):
    """Set up a project and return a CLI runner whose keyword options are project-relative paths."""

    def run(command, *args, **paths):
        main(
            [
                command,
                *args,
                *(f"--{option}={tmp_path / path}" for option, path in paths.items()),
            ]
        )

    run("ingest-files", "--season=2024", raw="raw", roster="roster", store="store")
    run("locate-nodes", "--season=2024", health="health", areas="areas", out="nodes")
    return run


def test_rerun_overwrites_report_after_late_arriving_file(
    spark, project, tmp_path, capsys
):
    def run_report(day):
        inputs = {"store": "store", "roster": "roster", "nodes": "nodes"}
        project("report", f"--report-day={day}", out="out", **inputs)

    def read_status(day):
        report_df = read_report(spark, str(tmp_path / "out"), day, "yesterday")
        return report_df.select("species", "tag_id", "n_pings", "closest_node")

    run_report(REPORT_DAY)
    run_report(date(2024, 6, 4))
    undetected_row = ("LARK", "1E500000", 0, "NA")
    assert_rows(
        read_status(REPORT_DAY), [("WREN", "00000071", 1, "004500"), undetected_row]
    )
    assert any(
        tmp_path.glob("out/report_day=2024-06-03/*/hourly/for_species=WREN/*.parquet")
    )

    (tmp_path / "raw/s.raw.late.csv").write_text(make_raw_csv(("14:01", "7e7000", -60)))
    project("ingest-files", "--season=2024", raw="raw", roster="roster", store="store")
    run_report(REPORT_DAY)
    assert_rows(
        read_status(REPORT_DAY), [("WREN", "00000071", 2, "7e7000"), undetected_row]
    )
    assert_rows(
        read_status(date(2024, 6, 4)), [("WREN", "00000071", 0, "NA"), undetected_row]
    )
    assert_rows(
        read_report(spark, str(tmp_path / "out"), REPORT_DAY, "signal_map"),
        [("00000071", "004500", -80.0, 1.5, 1.0, 1)],
    )
    project(
        "restated",
        f"--report-day={REPORT_DAY}",
        store="store",
        roster="roster",
        reports="out",
    )
    assert (
        capsys.readouterr()
        .out.splitlines()[1]
        .startswith("|00000071|2024-06-02|1|2|2|")
    )


def test_overview_writes_tag_list_and_find_prints_last_ping(
    spark, project, tmp_path, capsys
):
    inputs = {"store": "store", "roster": "roster/tags.csv", "nodes": "nodes"}
    project("overview", f"--report-day={REPORT_DAY}", out="out", **inputs)
    tag_list = read_report(spark, str(tmp_path / "out"), REPORT_DAY, "tag_list")
    assert_rows(tag_list, [(1, "00000071"), (2, "1E500000")])

    project(
        "find", "--season=2024", "--zone=Europe/Oslo", "--tags", "00000071", **inputs
    )
    assert "|00000071|2024-06-02 16:00:00|004500|-80.0|" in capsys.readouterr().out


def test_store_round_trips_through_csv_and_backfill_applies_roster_edit(
    spark, project, tmp_path
):
    project("export", store="store", out="csv")
    (tmp_path / "new").mkdir()
    (tmp_path / "new/s.raw.csv").write_text(make_raw_csv(("12:00", "004500", -85)))
    inputs = {"raw": "new", "roster": "roster", "history": "csv"}
    project("ingest-files", "--season=2024", store="copy", **inputs)
    store_copy = DetectionStore(spark, str(tmp_path / "copy"))
    project("compact", store="copy", out="collapsed")
    assert_rows(store_copy.read().select("rssi"), [(-85.0,), (-80.0,)])

    (tmp_path / "roster/tags.csv").write_text(
        ROSTER_CSV_TEMPLATE.format("2024-06-02 9:00")
    )
    project(
        "backfill",
        "--season=2024",
        raw="new",
        roster="roster",
        store="copy",
        out="changes",
    )
    assert_rows(store_copy.read().select("rssi"), [(-85.0,)])


def test_query_command_runs_query_by_name(spark, season_dir, tmp_path):
    command = [
        "query",
        "active_tag_list",
        "--tables",
        season_dir,
        "--out",
        str(tmp_path),
    ]
    main(command)
    assert read_published(spark, str(tmp_path)).count() > 0
    main([*command, "--season=1999"])
    assert read_published(spark, str(tmp_path)).count() == 0


def test_lookup_commands_write_all_rows(spark, project, tmp_path, capsys):
    (tmp_path / "raw/more.csv").write_text(
        make_raw_csv(*(("14:00", n, -70) for n in range(60)))
    )
    project("ingest-files", "--season=2024", raw="raw", roster="roster", store="store")
    inputs = {"store": "store", "roster": "roster", "nodes": "nodes"}
    project("find", "--season=2024", "--tags", "00000071", out="found", **inputs)
    tables = ("last_seen", "pings", "signal_map")
    assert [read_published(spark, f"{tmp_path}/found/{t}").count() for t in tables] == [
        61,
        61,
        1,
    ]

    (tmp_path / "asked.csv").write_text(
        "tag_id,date\n00000071,2024-06-09\n00000071,2024-06-01\n"
    )
    project("look-up", "--season=2024", requests="asked.csv", out="answers", **inputs)
    counts = (
        read_published(spark, f"{tmp_path}/answers")
        .groupBy("record_no", "is_last")
        .count()
    )
    assert_rows(counts, [(0, True, 61), (1, None, 1)])


def test_sync_and_run_process_project_end_to_end(spark, study_files):
    downloads = [*study_files.glob("raw/*"), *study_files.glob("health/*")]
    listing = [{"id": "1", "name": file.name} for file in downloads]
    for folder in ("downloads", "listings"):
        (study_files / folder).mkdir()
    for file in downloads:
        (study_files / "downloads" / file.name).write_text(file.read_text())
    (study_files / "downloads/not-offered.raw.csv").write_text(
        make_raw_csv(("15:00", "x", -50))
    )
    (study_files / "listings/s.json").write_text(
        json.dumps({"files": {"data": listing}}, indent=1)
    )

    main(["sync", "--season=2024", f"--project={study_files}"])
    assert (study_files / "data/raw/s.raw.2024-06-02.csv").exists()
    store = DetectionStore(spark, str(study_files / "store"))
    assert_rows(store.read().select("rssi"), [(-90.0,), (-80.0,)])

    main(["run", f"--report-day={REPORT_DAY}", f"--project={study_files}"])
    assert len(store.versions.current()) == 1
    assert_rows(
        read_report(spark, str(study_files / "reports"), REPORT_DAY, "signal_map"),
        [("00000071", "004500", -80.0, 1.5, 1.0, 1)],
    )
