"""The session log comes back from its CSV files as cleaning gives it."""

import os

import pytest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip(spark, folder):
    from riskloom.plans.session_csv import import_log_csv
    from riskloom.plans.core import clean_session_log
    from riskloom.sources.csv_log import CSV_COLUMNS
    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    back = import_log_csv(spark, data).orderBy("session_id").select(*CSV_COLUMNS).collect()
    assert back == clean_session_log(spark, data).orderBy("session_id").select(*CSV_COLUMNS).collect()


def test_a_log_is_written_in_ranges_of_ids(spark, tmp_path):
    from riskloom.plans.session_csv import write_session_csv
    from riskloom.sources.csv_log import CSV_COLUMNS
    from riskloom.sources.tables import read_table
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_session_csv(read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "session_log"), f"{tmp_path}/log")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "log").glob("part-*"))
    assert len(files) > 1
    assert files[0].read_text().startswith(",".join(CSV_COLUMNS) + "\n")


def test_only_records_with_line_breaks_are_put_together(spark, tmp_path):
    from riskloom.sources.csv_log import csv_records
    (tmp_path / "log.csv").write_text('a,b\n1,"x\n\ny"\n\n2,"z ""q"""\r\n3,"\n"\n')  # made up
    records = csv_records(spark, str(tmp_path / "log.csv"))
    assert {r.position: r.record for r in records.collect()} == {0: "a,b", 1: '1,"x\n\ny"', 2: '2,"z ""q"""', 3: '3,"\n"'}
    assert "Union" in records._jdf.queryExecution().optimizedPlan().toString()
