"""Evidence for reviewers: how unusual each feature of a flagged bidder is among labelled humans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordered import group_medians, ranked
from gavel.schema import FEATURE_NAMES


def nine_digits(value: Column) -> Column:
    """A double rounded to 9 significant digits, so that rounding noise does not part equal values."""
    return F.format_string("%.8e", value).cast("double")


def feature_values(profiles: DataFrame, *keep: str) -> DataFrame:
    """Profiles in long form: the kept columns, ``feature`` and ``value``."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURE_NAMES])
    return profiles.select(*keep, F.explode(values).alias("v")).select(*keep, "v.*")


def case_evidence(cases: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per case and feature: its value, the humans' median, and the share of humans below it, equal ones counting half.

    ``cases`` hold ``run_id``, ``bidder_id`` and ``score``; ``labelled`` the labelled
    profiles. The cases' values are ranked among the humans' in one ordered pass over
    distinct values, so neither side is compared pair by pair.
    """
    own = feature_values(labelled.join(cases, "bidder_id"), "run_id", "bidder_id", "score")
    own = own.withColumn("rounded", F.when(F.col("value").isNotNull(), nine_digits(F.col("value"))))
    humans = feature_values(labelled.where("outcome = 0")).where("value IS NOT NULL")
    weighed = humans.select("feature", nine_digits(F.col("value")).alias("rounded"), F.lit(1).alias("humans"))
    weighed = weighed.unionByName(own.where("rounded IS NOT NULL").select("feature", "rounded", F.lit(0).alias("humans")))
    counts = weighed.groupBy("feature", "rounded").agg(F.sum("humans").alias("humans"))
    places = ranked(counts, ["feature"], "rounded", weights=["humans"])
    totals = humans.groupBy("feature").agg(F.count("*").alias("_total"))
    medians = group_medians(humans.select("feature", F.col("value").alias("human_median")), ["feature"], ["human_median"])
    found = own.join(places, ["feature", "rounded"], "left").join(F.broadcast(totals), "feature", "left").join(
        F.broadcast(medians), "feature", "left")
    percentile = F.try_divide(F.col("_before_humans") + F.col("humans") / 2, F.col("_total"))
    return found.select("run_id", "bidder_id", "score", "feature", "value", "human_median", percentile.alias("human_percentile"))
