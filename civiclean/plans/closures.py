"""How housing violations open, close and come back, from the latest record of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclean.functions.codes import housing_class
from civiclean.functions.dates import lenient_date
from civiclean.functions.text import NULL_TOKEN, java_trim
from civiclean.plans.violations import f, latest_state_of, violation_lines

OPEN, CLOSED = 1, 0


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every violation with its class, borough, order number and closing date, null unless closed."""
    latest = latest_state_of(violation_lines(spark, root, skip_withdrawn=True), housing_class(f(15)).alias("class"),
                             java_trim(f(4)).alias("borough"), java_trim(f(23)).alias("order_number"), lenient_date(f(29)).alias("closed_on"))
    return latest.withColumn("closed_on", F.when(F.col("violation_status") == CLOSED, F.col("closed_on")))


def closure_curve(records: DataFrame) -> DataFrame:
    """For each class and number of days after which a violation closed, the share still open after as many days.

    This is the Kaplan-Meier estimate. Violations still open count as open up to the day of their last export.
    """
    until = F.when(F.col("violation_status") == OPEN, F.col("snapshot_date")).otherwise(F.col("closed_on"))
    days = records.where(F.col("violation_status").isin(OPEN, CLOSED)).select("class", F.date_diff(until, "inspection_date").alias("days"), "violation_status")
    counts = days.where("days >= 0").groupBy("class", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("violation_status") == CLOSED).alias("n_closed"))
    # One row per class and day, so these windows stay small.
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("days")))).where("n_closed > 0")
    share = F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(Window.partitionBy("class").orderBy("days"))
    return at_risk.select("class", "days", "n_at_risk", "n_closed", share.alias("open_share"))


def backlog(records: DataFrame) -> DataFrame:
    """Violations opened, closed and open at the end of each day on which one opened or closed, per borough and class."""
    known = records.where("inspection_date is not null").where(
        (F.col("violation_status") == OPEN) | (F.col("closed_on") >= F.col("inspection_date")))
    event = lambda day, opened: F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"))
    events = known.select("borough", "class", F.inline(F.array(event("inspection_date", 1), event("closed_on", 0)))).where("day is not null")
    daily = events.groupBy("borough", "class", "day").agg(F.sum("opened").alias("n_opened"), F.count_if(F.col("opened") == 0).alias("n_closed"))
    so_far = Window.partitionBy("borough", "class").orderBy("day")
    return daily.withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))


def repeats(records: DataFrame) -> DataFrame:
    """Violations that repeat one for the same order in the same building that had been closed by then.

    Earlier ones are summed up by the day from which they can be repeated, so a building with very many violations is
    no more than a row for each day and order.
    """
    usable = records.where(F.col("building_id").isNotNull() & F.col("inspection_date").isNotNull() & ~F.col("order_number").isin("", NULL_TOKEN))
    same = ["building_id", "order_number"]
    # One closed on the day of its inspection can only be repeated from the next day on.
    from_day = F.greatest("closed_on", F.date_add("inspection_date", 1))
    closings = (usable.where("closed_on >= inspection_date").groupBy(*same, from_day.alias("day"))
                .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("closed_on", "violation_id")).alias("last")))
    asked = usable.select(*same, F.col("inspection_date").alias("day")).distinct()
    so_far = Window.partitionBy(*same).orderBy("day")
    before = (closings.join(asked, [*same, "day"], "full").withColumns({"n_repeated": F.sum("n").over(so_far), "previous": F.max("last").over(so_far)})
              .where("n_repeated > 0").select(*same, F.col("day").alias("inspection_date"), "n_repeated", "previous"))
    return usable.join(before, [*same, "inspection_date"]).select(
        "violation_id", *same, "n_repeated", F.col("previous.violation_id").alias("previous_id"),
        F.date_diff("inspection_date", "previous.closed_on").alias("days_since_closing"))


def violation_closure_curve(spark: SparkSession, root: str) -> DataFrame:
    """The share of violations of each class still open after so many days."""
    return closure_curve(latest_records(spark, root))


def open_violation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The number of open violations over the years, per borough and class."""
    return backlog(latest_records(spark, root))


def repeat_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations that show an earlier repair didn't last."""
    return repeats(latest_records(spark, root))
