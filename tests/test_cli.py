import json
import sqlite3
from contextlib import closing

import pytest

from heliovane import schemas
from heliovane.cli import EXIT_PARTIAL_LOAD, main
from heliovane.sources.inputs import read_site_list
from heliovane.sources.sqlite import read_sqlite
from tests.support import (
    assert_same_rows,
    hour,
    read_with_plain_spark,
    run_reference_sql,
)


@pytest.fixture
def database(tmp_path):
    readings = [
        (1, 4, hour(0), 1.5, 2, 300.0),
        (5, 4, hour(1), None, "calm", 100.0),
        (9, 4, "junk", 1.0, 1.0, 1.0),
    ]
    path = tmp_path / "weather.sqlite"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            f"CREATE TABLE locations ({', '.join(schemas.LOCATIONS.names)})"
        )
        connection.execute(
            f"CREATE TABLE weather_hourly ({', '.join(schemas.READINGS.names)})"
        )
        connection.execute("INSERT INTO locations VALUES (4, 'Alpha', 10, 20.5, 'UTC')")
        connection.executemany(
            "INSERT INTO weather_hourly VALUES (?, ?, ?, ?, ?, ?)", readings
        )
    return str(path)


def test_read_sqlite_partitions_by_id_range_and_nulls_non_numeric_measures(
    spark, database
):
    readings = read_sqlite(
        spark, database, "weather_hourly", schemas.READINGS, ids_per_task=2
    )
    assert readings.rdd.getNumPartitions() == 2
    assert_same_rows(
        readings.select("id", "wind_speed_ms"), [(1, 2.0), (5, None), (9, 1.0)]
    )


def test_imported_store_supports_report_run_and_sql_commands(
    spark, database, tmp_path, capsys
):
    store = str(tmp_path / "store")
    assert main(["import-sqlite", "--store", store, database]) == 0
    assert main(["compact", "--store", store]) == 0
    assert main(["report", "--store", store, "--out", str(tmp_path / "reports")]) == 0
    assert_same_rows(
        read_with_plain_spark(spark, tmp_path / "reports" / "renewable_index"),
        [("Alpha", 300.0, 2.0, 500.0)],
    )

    assert (
        main(["run", "solar_mean", "--data", store, "--save", str(tmp_path / "saved")])
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "saved")), [("Alpha", 200.0)])

    statement = "SELECT sum(solar_rad_wm2) FROM weather_hourly JOIN locations ON locations.id = location_id"
    main(["sql", "--store", store, statement])
    assert "400.0" in capsys.readouterr().out


def test_ingest_loads_valid_readings_and_reports_partial_load(
    spark, odd_folder, tmp_path, capsys
):
    sites = f"{odd_folder}/sites.parquet"
    responses = f"{odd_folder}/archive_responses.parquet"
    assert (
        main(
            [
                "ingest",
                "--store",
                str(tmp_path),
                "--sites",
                sites,
                "--responses",
                responses,
            ]
        )
        == EXIT_PARTIAL_LOAD
    )
    assert (
        json.loads(capsys.readouterr().out)["new_readings"]
        == run_reference_sql("ingest_archive", odd_folder).num_rows
    )


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["report", "--store", str(tmp_path / "mistyped"), "--out", str(tmp_path)])


def test_json_site_list_allows_missing_fields(spark, tmp_path):
    (tmp_path / "sites.json").write_text('{"site_seq": 1, "name": "", "lat": 1}\n')
    assert_same_rows(
        read_site_list(spark, str(tmp_path / "sites.json")), [(1, "", 1.0, None)]
    )


def test_csv_site_list_preserves_names_exactly(spark, tmp_path):
    (tmp_path / "sites.csv").write_text(
        'site_seq,name,lat,lon\n1," Ridge, ""Öst""\nside",1.5,2\n2,Flat,,3\n', "utf-8"
    )
    expected = [(1, ' Ridge, "Öst"\nside', 1.5, 2.0), (2, "Flat", None, 3.0)]
    assert_same_rows(read_site_list(spark, str(tmp_path / "sites.csv")), expected)
