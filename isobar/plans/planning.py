"""Answers for planning ahead: how early to trust a warning, and when the ground stays free of frost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import midnight
from isobar.functions.geo import sector_code
from isobar.functions.wind import wind_speed_category
from isobar.operators.latest import newest_issue_flag
from isobar.plans.reports import FOG_LIMIT

MAX_DAYS_AHEAD = 6
STRONG_BANDS = ("Strong", "Gale")


def warning_conditions() -> dict[str, Column]:
    """Each warning with the condition under which a daily forecast gives it."""
    return {
        "fog": F.col("visibility_approx_local_midnight") < FOG_LIMIT,
        "wind": wind_speed_category("wind_speed_approx_local_midday").isin(*STRONG_BANDS)
                | wind_speed_category("wind_speed_approx_local_midnight").isin(*STRONG_BANDS),
        "freeze_thaw": (F.col("max_temperature_day") > 0) & (F.col("min_temperature_night") < 0),
    }


def warning_reliability(daily: DataFrame, max_days_ahead: int = MAX_DAYS_AHEAD) -> DataFrame:
    """Per warning and number of days ahead: how often the warning then known was confirmed, withdrawn or missing.

    The known issue is the newest up to midnight at the start of the day that lies so many days before the forecast
    one; the final issue is the newest of all. An issue warns if any of its rows does. One pass over the feed finds all
    known issues of a sector and day at once; rows without a sector or an issue time do not count.
    """
    warnings, ahead = warning_conditions(), range(max_days_ahead + 1)
    known = {(name, days): newest_issue_flag(condition, until=midnight(F.date_sub("validity_date", days)))
             for name, condition in warnings.items() for days in ahead}
    sector_days = (daily.where("pc_sect IS NOT NULL AND issued_at IS NOT NULL").groupBy("pc_sect", "validity_date").agg(
        *[flag.alias(f"{name}_{days}") for (name, days), flag in known.items()],
        *[newest_issue_flag(condition).alias(name) for name, condition in warnings.items()]))

    def row(name: str, days: int) -> Column:
        then, final = F.col(f"{name}_{days}"), F.col(name)
        return F.struct(F.lit(name).alias("warning"), F.lit(days).alias("days_ahead"), F.count(then).alias("sector_days"),
                        F.count_if(then & final).alias("confirmed"), F.count_if(then & ~final).alias("withdrawn"),
                        F.count_if(~then & final).alias("missed"))

    return sector_days.agg(F.array(*[row(name, days) for name, days in known]).alias("rows")).select(F.inline("rows"))


def open_ground_season(daily: DataFrame) -> DataFrame:
    """Per sector and year: the last spring and first autumn frost, the days between, and how many of them are unknown.

    Only the newest issue of a sector and date counts. A day is known if one of its rows gives a night minimum. Unknown
    days are what the known ones leave of the season, so days without any forecast need no calendar.
    """
    date, minimum = F.col("validity_date"), F.col("min_temperature_night")
    days = (daily.select(sector_code("pc_sect").alias("sector"), "validity_date", "issued_at", "min_temperature_night").where("sector IS NOT NULL")
            .groupBy("sector", F.year("validity_date").alias("year"), "validity_date")
            .agg(newest_issue_flag(minimum < 0).alias("frost"), newest_issue_flag(minimum.isNotNull()).alias("known")))
    year = Window.partitionBy("sector", "year")  # a row per date, at most 366
    spring = F.max(F.when(F.col("frost") & (F.month(date) <= 6), date)).over(year)
    autumn = F.min(F.when(F.col("frost") & (F.month(date) > 6), date)).over(year)
    inside = F.col("known") & (date > F.col("last_spring_frost")) & (date < F.col("first_autumn_frost"))
    free = F.datediff("first_autumn_frost", "last_spring_frost") - 1
    return (days.withColumn("last_spring_frost", spring).withColumn("first_autumn_frost", autumn)
            .groupBy("sector", "year", "last_spring_frost", "first_autumn_frost").agg(F.count_if(inside).alias("known_days"))
            .select("sector", "year", "last_spring_frost", "first_autumn_frost", free.alias("frost_free_days"),
                    (free - F.col("known_days")).cast("int").alias("unknown_days")))
