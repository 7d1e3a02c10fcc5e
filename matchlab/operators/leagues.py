"""Leagues: teams that are linked by a chain of games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.session import new_run_dir
from matchlab.sources.files import materialize


def leagues(meetings: DataFrame) -> DataFrame:
    """(team_id, league) for meetings of two codes (``home_id``, ``away_id``).

    A league is named after its least code. Every step gives each code the
    least name among itself and the codes it met, and then the name that this
    code has by now, so long chains close in few steps. Steps are written,
    which keeps plans short.
    """
    run = new_run_dir(meetings.sparkSession, "leagues")
    pairs = meetings.select(F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"), F.col("away_id").alias("met")),
        F.struct(F.col("away_id").alias("team_id"), F.col("home_id").alias("met")))))
    pairs = materialize(pairs.where("team_id is not null and met is not null").distinct(), f"{run}/pairs")
    named = pairs.groupBy("team_id").agg(F.least(F.col("team_id"), F.min("met")).alias("league"))
    step = 0
    while True:
        named = materialize(named, f"{run}/{step}")
        near = (pairs.join(named.withColumnRenamed("team_id", "met"), "met").groupBy("team_id")
                .agg(F.min("league").alias("league")))
        if near.join(named, ["team_id", "league"], "left_anti").isEmpty():
            return named
        lead = named.select(F.col("team_id").alias("league"), F.col("league").alias("lead"))
        named = near.join(lead, "league").select("team_id", F.col("lead").alias("league"))
        step += 1
