"""Readers for raw files, on files written by the test."""

from __future__ import annotations

from pathlib import Path

from wxframe.plans.catalog import catalog_from_months, station_catalog, station_months_from_files
from wxframe.plans.cleaning import combine_station_files
from wxframe.sources.site_list import read_text_lines, site_list, station_list
from wxframe.sources.station_files import bad_file_report, read_station_files

PREAMBLE = [f"preamble line {i}" for i in range(1, 14)]


def write_station_file(root: Path, station: str, month: str, rows: list[str]) -> None:
    folder = root / station.lower().replace(" ", "_")
    folder.mkdir(parents=True, exist_ok=True)
    lines = PREAMBLE + rows + ["Totals:,,10.0,5.0,,,,,,,"]
    (folder / f"{folder.name}-{month}.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode("latin-1"))


def test_station_files_round_trip(spark, scratch):
    root = Path(scratch) / "tables"
    # made-up readings for two stations; the second file of station B has an ISO date
    write_station_file(root, "STATION A", "202401", ["STATION A,01/01/2024,3.0,0.2,,25.1,12.0,80,40,3.5,20.1", "STATION A,02/01/2024,NA,-0.5,,26.0,13.5,,,4.0,21.0"])
    write_station_file(root, "STATION B", "202401", ["STATION B,01/01/2024,1.0,0,,30.0,20.0,70,30,2.0,25.0"])
    write_station_file(root, "STATION B", "202402", ["STATION B,2024-02-01,1.0,0,,30.0,20.0,70,30,2.0,25.0"])
    lines = read_station_files(spark, f"{root}/*/*.csv")
    rows = lines.orderBy("file_path", "line_no").collect()
    assert len(rows) == 7  # 4 data lines and 3 footers
    first = rows[0]
    assert first.line_no == 14 and first.station_name == "STATION A" and first.obs_date == "01/01/2024"
    assert first.max_temp_c == "25.1" and first.solar_radiation_mj == "20.1"
    bad = bad_file_report(lines).collect()
    assert [(Path(r.file_path).name, r.station, r.bad_lines, r.first_bad_line, r.total_lines) for r in bad] == [
        ("station_b-202402.csv", "station_b", 1, 14, 1)
    ]
    cat = {r.station: r for r in station_catalog(lines, as_of_month=1, min_months=1, min_coverage=0).collect()}
    assert cat["station_a"].issue == "No" and cat["station_b"].issue == "Station Stopped"
    assert cat["station_b"].months_available == 2 and cat["station_b"].largest_gap == 0
    combined = combine_station_files(lines, station_catalog(lines, as_of_month=1, min_months=1, min_coverage=0))
    assert combined.count() == 2
    listed = catalog_from_months(station_months_from_files(spark, f"{root}/*/*.csv"), 1, 1, 0)
    assert sorted(listed.collect()) == sorted(station_catalog(lines, as_of_month=1, min_months=1, min_coverage=0).collect())


SITE_TEXT = """Site list (made up for the test)

Site    Dist  Site name                                 Start    End       Lat       Lon    Source   STA Height (m)
--------------------------------------------------------------------------------------------------------------------
000001     01 ALPHA AWS                                    1990      ..  -30.0000 150.0000       GPS       NSW     100.0
000002     02 BETA/GAMMA                                   1950    1980  -31.0000 151.0000       GPS       VIC
000003     03 DELTA                                        1960      ..            152.0000       GPS        WA      50.5

000004     04 NOT A SITE AFTER THE BLANK LINE? (kept)      1960      ..  -33.0000 153.0000       GPS        WA      10.0
3 stations
000005     05 AFTER FOOTER                                 1960      ..  -33.0000 153.0000       GPS        WA      10.0
"""


def test_site_list_and_station_list(spark, scratch):
    folder = Path(scratch)
    (folder / "sites.txt").write_text(SITE_TEXT)
    (folder / "ids.txt").write_text("0: ALPHA\n\n1:BETA_GAMMA  \nnot a station line\n2:   DELTA\n")
    sites = site_list(read_text_lines(spark, str(folder / "sites.txt"))).orderBy("site_no").collect()
    assert [s.site_no for s in sites] == [1, 2, 3, 4]
    assert sites[0].station_name == "ALPHA" and sites[0].is_open and sites[0].elevation_m == 100.0
    assert sites[1].station_name == "BETA_GAMMA" and sites[1].end == "1980" and sites[1].elevation_m is None
    assert sites[2].latitude is None and sites[2].longitude == 152.0
    wanted = station_list(read_text_lines(spark, str(folder / "ids.txt"))).orderBy("id").collect()
    assert [(w.id, w.station_name, w.line_no) for w in wanted] == [(0, "ALPHA", 1), (1, "BETA_GAMMA", 3), (2, "DELTA", 5)]
