"""Histories, reconciliation and restored topics: reference SQL, worked examples and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.plans import avro_records, delimited, histories, monitoring, reconciliation, restore
from tests.compare import assert_same, duck

DELIMITED = "topic string, partition int, offset long, ts timestamp, rowkey string, value string"


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_welcome_mails(spark, tables):
    assert_same(histories.welcome_mails(spark, tables), duck(tables), histories.WELCOME_MAILS_SQL)
    listed = delimited.mailing_list(spark, tables).select("rowkey")
    assert listed.exceptAll(histories.welcome_mails(spark, tables).select("rowkey")).count() == 0


@pytest.mark.parametrize("opted_out,mailed", [((11, 0), (10, 0)), ((9, 30), (12, 0))])
def test_welcome_mail_example(spark, tmp_path, opted_out, mailed):
    """Made-up members: one signs up, gives an address, opts out and opts in again."""
    rows = [("member_signups", (9, 0), "Ann,Ames,true"), ("member_contact", (10, 0), "ann@mail.test"),
            ("member_signups", opted_out, "Anna,Ames,false"), ("member_signups", (12, 0), "Anne,Ames,true")]
    log = [(topic, 0, i, dt.datetime(2026, 3, 2, *time, tzinfo=dt.timezone.utc), "m1", value) for i, (topic, time, value) in enumerate(rows)]
    spark.createDataFrame(log, DELIMITED).write.parquet(f"{tmp_path}/delimited_log.parquet")
    mails = histories.welcome_mails(spark, str(tmp_path)).selectExpr("hour(mail_ts)", "minute(mail_ts)", "firstname", "email").collect()
    assert list(map(tuple, mails)) == [(*mailed, "Ann" if mailed == (10, 0) else "Anne", "ann@mail.test")]


def test_current_periods_are_the_latest_people(spark, tables):
    history = histories.person_history(spark, tables)
    current = history.filter("valid_to is null").select("key", *histories.PERSON_FIELDS)
    latest = avro_records.person_latest(spark, tables).select(current.columns)
    assert current.count() == latest.count() > 0 and current.exceptAll(latest).count() == 0
    assert history.filter("valid_to <= valid_from").count() == 0


def test_vacations_with_employees(spark, tables):
    """Each record against the one period of the history that holds at its time."""
    joined = histories.vacation_with_employee(spark, tables)
    names = ["first_name", "last_name", "email"]
    people = histories.person_history(spark, tables).select("key", "valid_from", "valid_to", *names)
    held = (F.col("key") == F.col("employee_id").cast("string")) & (F.col("valid_from") <= F.col("rowtime")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("rowtime")))
    expected = delimited.vacation_stream(spark, tables).join(people, held, "left").select(joined.columns)
    assert joined.count() == expected.count() and joined.exceptAll(expected).count() == 0
    assert joined.filter("first_name is not null").count() > 0


def test_reconciliation(spark, tables):
    con = duck(tables)
    con.register("avro_purchases", avro_records.purchase_avro_ingest(spark, tables).select("product", "quantity").toPandas())
    assert_same(reconciliation.purchase_reconciliation(spark, tables), con, reconciliation.PURCHASE_RECONCILIATION_SQL)


def test_restored_log(spark, tables, tmp_path):
    """Groups have as many unread records after a restore as before."""
    out = str(tmp_path / "restored")
    assert_same(restore.log_restore(spark, tables, out), duck(tables), restore.LOG_RESTORE_SQL)
    place = ["topic", "partition"]
    ends = spark.read.parquet(f"{out}/records").groupBy(*place).agg(F.count("*").alias("end"))
    unread = spark.read.parquet(f"{out}/positions").join(ends, place, "left").select("group_id", *place, (F.coalesce("end", F.lit(0)) - F.col("position")).alias("lag"))
    before = monitoring.consumer_lag(spark, tables).filter("position is not null").select("group_id", *place, "lag")
    assert unread.count() == before.count() > 0 and unread.exceptAll(before).count() == 0
