"""Per-user payloads, the user filter, the CSV reader and display columns."""


from pyspark.sql import functions as F

import golden
from compare import spark_rows
from riskloom.operators.display import initials, label_caption
from riskloom.plans import reports
from riskloom.sources.tables import new_work_dir, read_sessions


def test_user_filter_matches_full_result(spark, data_root):
    d = f"{data_root}/sf0.001"
    full = reports.incident_report(spark, d)
    uid = full.orderBy("user_id").first().user_id
    one = reports.incident_report(spark, d, user_id=uid)
    assert spark_rows(one) == spark_rows(full.where(F.col("user_id") == uid))
    assert reports.user_activity(spark, d, user_id="no-such-user").count() == 0
    act = reports.user_activity(spark, d, user_id=uid).first()
    dates = [x.date for x in act.days]
    assert dates == sorted(dates)
    keys = [(s.date, s.login_time, s.session_id) for s in act.sessions]
    assert keys == sorted(keys)


def test_csv_round_trip(spark):
    path = new_work_dir(spark, "csv") + "/sessions.csv"
    df = golden.session_df(spark)
    df.write.option("header", True).option("nullValue", "None").csv(path)
    back = read_sessions(spark, path)
    assert spark_rows(back) == spark_rows(df)


def test_names_and_labels_are_shown_short(spark):
    rows = [("Ana María López", 1), ("  de  Élan ", 0), ("", None), (None, 1)]
    got = spark.createDataFrame(rows, "name string, label int").select(initials("name"), label_caption("label")).collect()
    assert [tuple(r) for r in got] == [("AML", "Anomaly"), ("dÉ", "Normal"), ("", "Normal"), (None, "Anomaly")]
