"""Test the command-line interface end to end."""

from tests.support import write_rows
from tillhouse.cli import main, discover_jobs


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_streaming_output_table_is_queryable(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    inbox_dir = tmp_path / "inbox"
    for line_no, lat in enumerate([-10.0, -20.0]):
        row = (line_no, "1310", lat, -50.0, "SP", "SP")
        write_rows(
            inbox_dir / "raw_geolocation" / f"{line_no}.parquet",
            "raw_geolocation",
            [row],
        )
        assert (
            main(
                [
                    "stream",
                    "live_geolocation",
                    "--inbox",
                    str(inbox_dir),
                    "--lake",
                    lake_dir,
                ]
            )
            == 0
        )
    assert (
        main(
            [
                "sql",
                "--lake",
                lake_dir,
                "SELECT sum(geolocation_lat) FROM live_geolocation",
            ]
        )
        == 0
    )
    assert "-15.0|" in capsys.readouterr().out
