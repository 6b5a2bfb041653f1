"""Matching, recommendations, forecasts and anomaly scores, measured on planted or held-out rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from orderlake.plans import anomalies, forecast, matching
from orderlake.plans.customers import customer_region
from orderlake.plans.orders import order_lines
from orderlake.sources import tables

RECORDS = "record_id string, full_name string, email string, phone string, street string, zip string"


def test_people_match_by_name_and_contact(spark):
    # All people are made up for the test.
    rows = [
        ("a", "Ann Lowe", "ann@mail.test", "(555) 123 4567", "1 Elm St", "01234"),
        ("b", " ANN LWOE", None, "123-4567", None, None),           # a slip, no area code
        ("c", "Ann Low", None, None, "1 ELM  ST", "1234"),          # zip without its zero
        ("d", "Peter Lowe", "ann@mail.test", "(555) 123 4567", "1 Elm St", "01234"),  # family
        ("e", "Ann Lowe", "other@mail.test", "555 999 0000", "7 Oak St", "99999"),    # namesake
        ("f", None, "ann@mail.test", None, None, None),
        ("g", "Bo", "n/a", "n/a", "", ""), ("h", "Bo", "n/a", "n/a", "", ""),
        ("i", "x" * 500, "x@mail.test", None, None, None), ("j", "x" * 500, "X@mail.test ", None, None, None),
    ]
    got = {r["record_id"]: (r["person_id"], r["records"], r["matched_on"])
           for r in matching.same_people(spark.createDataFrame(rows, RECORDS)).collect()}
    assert got == {"a": ("a", 3, ["address", "phone"]), "b": ("a", 3, ["phone"]), "c": ("a", 3, ["address"]),
                   "i": ("i", 2, ["email"]), "j": ("i", 2, ["email"])}
    assert matching.same_people(spark.createDataFrame([], RECORDS)).count() == 0


def test_only_records_with_a_common_entry_are_listed(spark):
    records = spark.createDataFrame([  # made up for this test
        ("1", "Ann Lee", "a@x.org", None, None, None), ("2", "Anne Lee", "a@x.org", None, None, None),
        ("3", "Bob Ray", "a@x.org", None, None, None), ("4", "Ann Lee", "b@x.org", None, None, None)],
        "record_id string, full_name string, email string, phone string, street string, zip string")
    assert sorted(r.record_id for r in matching.with_company(records).collect()) == ["1", "2"]


def test_planted_second_records_are_found(spark, sf001):
    records = matching.customer_records(tables.customer_docs(spark, sf001)).where(
        "length(full_name) > 8 and email like '%@%' and street is not null and zip is not null")
    # Made-up second sign-ups: a letter of the name is lost, and the phone and one more contact are new.
    slip = F.concat(F.substring("full_name", 1, 3), F.expr("substring(full_name, 5)"))
    moved = F.crc32("record_id") % 2 == 0
    again = records.where(F.crc32("record_id") % 5 < 2).select(
        F.concat(F.lit("second-"), "record_id").alias("record_id"), slip.alias("full_name"),
        F.when(moved, F.upper("email")).otherwise(F.concat(F.lit("new."), "email")).alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.when(moved, F.lit("1 New St")).otherwise(F.col("street")).alias("street"), "zip")
    planted = again.count()
    found = matching.same_people(records.union(again)).collect()
    people = {}
    for row in found:
        people.setdefault(row["person_id"], set()).add(row["record_id"].removeprefix("second-"))
    right = sum(len(ids) == 1 for ids in people.values())
    assert planted > 500
    assert right >= 0.98 * planted
    assert right >= 0.98 * len(people)


def test_forecast_beats_the_value_of_last_year(spark, sf001):
    monthly = forecast.monthly_quantities(order_lines(tables.order_docs(spark, sf001))).cache()
    for first in ("2023-10-01", "2024-04-01", "2024-10-01"):
        ahead = forecast.forecast_demand(monthly.where(F.col("month") < first))
        both = ahead.join(monthly, ["product_id", "month"], "left").fillna(0, ["quantity"])
        ours, last_year = both.agg(F.avg(F.abs(F.col("forecast_quantity") - F.col("quantity"))),
                                   F.avg(F.abs(F.col("year_before") - F.col("quantity")))).first()
        assert ours < 0.9 * last_year


def test_forecast_of_steady_sales(spark):
    schema = "product_id string, month date, quantity double"
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(30)]
    rows = [("p", m, 9.0) for m in months] + [("new", months[-1], 4.0), ("returns", months[-1], -3.0)]
    got = {(r["product_id"], str(r["month"])): round(r["forecast_quantity"], 1)
           for r in forecast.forecast_demand(spark.createDataFrame(rows, schema)).collect()}
    coming = ["2024-07-01", "2024-08-01", "2024-09-01"]
    assert got == {(p, m): n for p, n in [("p", 9.0), ("new", 4.0), ("returns", 0.0)] for m in coming}
    assert forecast.forecast_demand(spark.createDataFrame([], schema)).count() == 0


def test_planted_order_errors_score_high(spark, sf001):
    docs = tables.order_docs(spark, sf001)
    # Deliberately corrupted orders: totals with a lost decimal point, or shipped years later.
    wrong = F.crc32("order_id") % 400 == 0
    late = F.crc32("order_id") % 800 == 0
    broken = (docs.withColumn("total_amount", F.when(wrong & ~late, F.col("total_amount") * 1000)
                              .otherwise(F.col("total_amount")))
              .withColumn("shipping_date", F.when(late, F.lit("2099-01-01")).otherwise(F.col("shipping_date"))))
    customers = customer_region(tables.customer_docs(spark, sf001), tables.state_regions(spark, sf001))
    scores = anomalies.anomaly_scores(anomalies.order_measures(broken, customers)).cache()
    assert scores.where("score is null or score < 0 or isnan(score)").count() == 0
    usual = scores.where(~wrong).approxQuantile("score", [0.95], 0.001)[0]
    planted = scores.where(wrong)
    assert planted.where(F.col("score") > usual).count() >= 0.8 * planted.count() > 0
    assert anomalies.anomaly_scores(anomalies.order_measures(docs.limit(0), customers)).count() == 0
