"""How long drives last, and which ones are likely to fail soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import (
    brand_of,
    drive_serial,
    failure_flag,
    is_drive,
    null_if_token,
    numeric_value,
)
from fleetstats.operators.summaries import day_column
from fleetstats.session import ensure_checkpoint_dir

HOURS_A_YEAR = 8760
DAYS_A_YEAR = 365
#: SMART counters of errors: reallocated, uncorrectable, timed-out and pending sectors.
ERROR_COUNTERS = ("smart_5_raw", "smart_187_raw", "smart_188_raw", "smart_197_raw",
                  "smart_198_raw")


def finite_number(column: str) -> Column:
    """The number in a text column, null when there is none or it is infinite."""
    value = numeric_value(column)
    return F.when(F.abs(value) < float("inf"), value)


def drive_survival_by_age(df: DataFrame) -> DataFrame:
    """Per brand and full year of age, the share of drives expected to outlast it.

    Age comes from the power-on hours. Failures over drive-years at an age give
    its hazard, and the survival is exp(-sum of hazards so far), so drives
    that join late or leave count only for the days they were seen. Rows
    without a serial, a model or an age are left out; bad dates do not matter.
    One aggregation reduces the facts to brands times ages before the window.
    """
    hours = finite_number("smart_9_raw")
    counts = (df.where(is_drive("serial_number") & null_if_token("model").isNotNull()
                       & (hours >= 0))
              .groupBy(brand_of("model").alias("brand"),
                       F.floor(hours / HOURS_A_YEAR).alias("age_years"))
              .agg(F.count(F.lit(1)).alias("drive_days"),
                   F.sum(failure_flag("failure")).cast("bigint").alias("drive_failures")))
    hazard = F.col("drive_failures") / (F.col("drive_days") / DAYS_A_YEAR)
    return counts.withColumn("survival", F.exp(-F.sum(hazard).over(
        Window.partitionBy("brand").orderBy("age_years"))))


def failure_risk_scores(df: DataFrame, counters=ERROR_COUNTERS, days: int = 30,
                        penalty: float = 0.001) -> DataFrame:
    """The risk that each drive still reporting fails within ``days`` days.

    A logistic regression over ln(1 + counter) learns from all rows that are
    old enough to tell whether a failure followed, and minimises the mean log
    loss plus ``penalty`` times the squared weights. A drive counts as
    reporting when it has a row in the last ``days`` days and never failed;
    its risk is that of its latest day, the highest where rows tie. Where all
    rows learned from agree, the risk is their label; without any, the result
    is empty. Missing, unreadable and negative counters count as 0.

    Equal readings are folded together with their number before the fit, and
    only failures are joined, by serial and day, so a serial with very many
    rows is spread over its days.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(
        drive_serial("serial_number").alias("serial_number"), day_column(df).alias("date"),
        failure_flag("failure").alias("failed"),
        *[F.coalesce(F.log1p(F.greatest(finite_number(c), F.lit(0.0))), F.lit(0.0)).alias(c)
          for c in counters]).where("serial_number IS NOT NULL AND date IS NOT NULL")
    recent = F.date_sub(F.lit(rows.agg(F.max("date")).first()[0]).cast("date"), days)
    warned = (rows.where("failed = 1")
              .select("serial_number", F.explode(F.sequence(
                  F.date_sub("date", days), F.col("date"))).alias("date"))
              .distinct().withColumn("label", F.lit(1.0)))
    training = (rows.where(F.col("date") <= recent).join(warned, ["serial_number", "date"], "left")
                .groupBy(*counters, F.coalesce("label", F.lit(0.0)).alias("label"))
                .agg(F.count(F.lit(1)).cast("double").alias("rows")).checkpoint())
    labels = [r["label"] for r in training.select("label").distinct().collect()]
    if len(labels) == 2:
        # The regression halves its penalty term.
        model = LogisticRegression(
            weightCol="rows", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-12,
        ).fit(VectorAssembler(inputCols=list(counters), outputCol="features").transform(training))
        score = sum((F.col(c) * float(w) for c, w in zip(counters, model.coefficients)),
                    F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-score))
    else:
        risk = F.lit(labels[0] if labels else None).cast("double")
    return (rows.groupBy("serial_number")
            .agg(F.max(F.struct("date", risk.alias("risk"))).alias("last"),
                 F.max("failed").alias("failed"))
            .where((F.col("last.date") > recent) & (F.col("failed") == 0)
                   & F.col("last.risk").isNotNull())
            .select("serial_number", "last.date", "last.risk"))
