"""Merging newly arrived forecast batches into a stored star.

State lives in a :class:`~isobar.sources.store.TableStore` beside the star
tables: the newest daily row per (sector, date) and the newest hourly row per
(sector, hour). State and fact are stored by validity month. A version writes
only the months its batch changes; its marker records which version folder
holds every month, so new issues for the coming days rewrite a month or two,
not the whole history. Applying a batch:

1. skips it if its id is already recorded (a replay after a stop), else writes
   its rows once into the new version's folder, from where all steps read them;
2. merges its rows into the newest-row state (an older or repeated issue
   changes nothing; a newer one replaces the stored forecast);
3. appends new dimension members, numbering them after the existing keys so
   no stored key changes;
4. computes again the fact rows of the batch's sectors and dates, and of the
   next stored date after each, whose change depends on the mean before it.
   A new location member adds rows to all dates of its sector, and a new
   weather label can add rows anywhere, so these reach further;
5. publishes everything as a new version; the previous version stays
   readable until the new marker is written.

After the last batch the star equals a full refresh over all rows received,
whatever the batch boundaries or arrival order; only generated key values
may differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import date_key
from isobar.operators.keys import dense_keys
from isobar.operators.latest import latest_per_key
from isobar.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from isobar.plans import star as star_plans
from isobar.plans.forecasts import daily_avg_temperature, latest_daily, latest_hourly, with_change
from isobar.plans.star import DIMENSION_BUILDERS, FACT, Star, fact_rows
from isobar.schemas import DAILY_FEED, HOURLY_FEED, STAR_SCHEMAS
from isobar.sources.store import TableStore

STATE_TABLES = ("latest_daily", "latest_hourly")
# Sector-days whose stored forecast, mean or change a batch altered.
CHANGES = "changes"
CHANGE_COLUMNS = ("pc_sect", "validity_date", "change", "issued_at", "daily_avg", "delta")

# Natural key and key column of each dimension.
_DIM_KEYS = {
    "dim_location": ("location_key", ["postcode", "longitude", "latitude"]),
    "dim_weather_type": ("weather_type_key", ["weather_type_code", "weather_description"]),
    "dim_wind_type": ("wind_type_key", ["wind_direction", "wind_speed_category"]),
}


def _month(col: str):
    return (F.year(col) * 100 + F.month(col)).cast("int")


# State table -> (schema, validity column, key columns, newest-row function).
_STATE = {
    "latest_daily": (DAILY_FEED, "validity_date", ["pc_sect", "validity_date"], latest_daily),
    "latest_hourly": (HOURLY_FEED, "validity_date_and_time", ["pc_sect", "validity_date_and_time"],
                      latest_hourly),
}


class IncrementalStar:
    """A star kept current by merging batches of feed rows."""

    def __init__(self, spark: SparkSession, root: str, keep_stored_ties: bool = False):
        """With ``keep_stored_ties`` a stored forecast also stays when another row of the same issue arrives."""
        self.spark = spark
        self.keep_stored_ties = keep_stored_ties
        self.store = TableStore(spark, root)
        self._cached: list[DataFrame] = []

    def applied_batches(self) -> list[str]:
        version = self.store.latest_version()
        return list(self.store.meta(version).get("applied", [])) if version else []

    def star(self, first: dt.date | None = None, last: dt.date | None = None) -> Star:
        """The newest star; with dates, its fact holds the months from ``first`` to ``last`` alone."""
        number = lambda day, other: other if day is None else day.year * 100 + day.month
        return self.star_of_months({m for m in self.fact_months() if number(first, m) <= m <= number(last, m)})

    def fact_months(self) -> dict[int, str]:
        """The months that the newest star's fact holds, each with the version that wrote it last."""
        version = self.store.latest_version()
        return {int(m): v for m, v in self.store.meta(version)["months"][FACT].items()} if version else {}

    def star_of_months(self, only: set[int]) -> Star:
        """The newest star, its fact reduced to the given months (as 202403)."""
        version = self.store.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed star under {self.store.root}")
        fact = self._read_months(self.store.meta(version)["months"][FACT], FACT, only)
        return Star(*[self.store.read(name, version) for name in star_plans.DIMENSIONS], fact, version)

    def changes(self) -> DataFrame:
        """The sector-days that the newest batch added or altered, with their values after it."""
        return self.store.read(CHANGES)

    def _read_months(self, months: dict[str, str], name: str, only: set[int] | None = None) -> DataFrame:
        """Rows of ``name`` from the month folders listed in ``months`` (month -> version)."""
        schema = STAR_SCHEMAS[FACT] if name == FACT else _STATE[name][0]
        paths = [f"{self.store.table_path(version, name)}/_month={month}"
                 for month, version in sorted(months.items()) if only is None or int(month) in only]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_months(self, rows: DataFrame, version: str, name: str) -> None:
        """Write ``rows`` by their ``_month``, each month in as few files as its size asks for."""
        (rows.hint("rebalance", F.col("_month")).write.partitionBy("_month")
             .mode("errorifexists").parquet(self.store.table_path(version, name)))

    def _merge_state(self, version: str, name: str, months: dict[str, str],
                     batch: DataFrame) -> dict[str, str]:
        """Write the merged state of the months ``batch`` touches; returns the new month map."""
        _, validity, keys, newest = _STATE[name]
        touched = {int(r[0]) for r in batch.select(_month(validity)).distinct().collect()
                   if r[0] is not None}
        if not touched:
            return dict(months)
        merged = (self._merge_newest(self._read_months(months, name, touched), batch, keys, newest)
                  if touched & {int(m) for m in months} else newest(batch))
        self._write_months(merged.withColumn("_month", _month(validity)), version, name)
        return {**months, **{str(m): version for m in touched}}

    def _table(self, version: str | None, name: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], STAR_SCHEMAS[name])
        return self.store.read(name, version)

    def _merge_dimension(self, name: str, old: DataFrame, batch_daily: DataFrame) -> DataFrame:
        fresh = DIMENSION_BUILDERS[name](batch_daily)
        if name == "dim_date":
            return old.unionByName(fresh).dropDuplicates(["date_key"])
        key, natural = _DIM_KEYS[name]
        # Members not stored yet; NULLs compare equal, as in the dimension's distinct.
        new = fresh.select(*natural).alias("m").join(
            old.select(*natural).alias("o"),
            [F.col(f"m.{c}").eqNullSafe(F.col(f"o.{c}")) for c in natural],
            "left_anti")
        start = (old.agg(F.max(key)).first()[0] or 0) + 1
        keyed = dense_keys(new, key, [F.col(c).asc_nulls_last() for c in natural], start=start)
        return old.unionByName(keyed.select(*STAR_SCHEMAS[name].names))

    def apply(self, batch_id: str, daily: DataFrame, hourly: DataFrame) -> str | None:
        """Merge one batch of staged daily and hourly rows; returns the new version (None if skipped)."""
        previous = self.store.latest_version()
        meta = self.store.meta(previous) if previous else {}
        applied = list(meta.get("applied", []))
        if batch_id in applied:
            return None
        version = self.store.new_version()
        # The merge reads the batch about twelve times; its source may be a stream or a filter over whole feeds.
        daily, hourly = (self.store.write(version, f"arrived_{name}", rows) for name, rows in (("daily", daily), ("hourly", hourly)))
        located = meta.get("months", {})
        months = {name: self._merge_state(version, name, located.get(name, {}), batch)
                  for name, batch in (("latest_daily", daily), ("latest_hourly", hourly))}
        dims = {}
        for name in DIMENSION_BUILDERS:
            merged = self._merge_dimension(name, self._table(previous, name), daily)
            dims[name] = self.store.write(version, name, merged)
        merged_dims = Star(**dims, fact_weather_forecast=None, version=version)
        months[FACT] = self._merge_fact(previous, version, located.get(FACT, {}), months, merged_dims, daily, hourly)
        while self._cached:
            self._cached.pop().unpersist()
        self.store.commit(version, {"applied": applied + [batch_id], "months": months,
                                    "tables": list(star_plans.TABLES) + list(STATE_TABLES) + [CHANGES]})
        return version

    def _merge_newest(self, state: DataFrame, batch: DataFrame, keys: list[str], newest) -> DataFrame:
        """Newest row per key over stored state and a batch, re-ranking only the batch's keys.

        The distinct keys of a small batch are broadcast and matched
        NULL-safely, so stored rows of untouched keys pass through without a
        shuffle; with a large batch the whole state is re-ranked.
        """
        if self.keep_stored_ties:
            state, batch = state.withColumn("_stored", F.lit(1)), batch.withColumn("_stored", F.lit(0))
            rest = [c for c in state.columns if c not in {*keys, "issued_at", "_stored"}]
            newest = lambda rows: latest_per_key(rows.repartition(*keys), keys, "issued_at", ["_stored", *rest])
        if batch.count() > DEFAULT_MAX_BROADCAST_ROWS:
            return newest(state.unionByName(batch))
        batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct().persist()
        self._cached.append(batch_keys)
        cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
        touched = state.join(F.broadcast(batch_keys), cond, "left_semi")
        kept = state.join(F.broadcast(batch_keys), cond, "left_anti")
        return kept.unionByName(newest(touched.unionByName(batch)))

    def _merge_fact(self, previous: str | None, version: str, old_months: dict[str, str], months: dict[str, dict[str, str]],
                    dims: Star, daily: DataFrame, hourly: DataFrame) -> dict[str, str]:
        """Write the fact's changed months and the list of changes; returns the fact's new month map."""
        if previous is None or dims.rows("dim_weather_type") != self._table(previous, "dim_weather_type").count():
            # Every row may be new or multiplied by a new label.
            redo = None
            forecasts = with_change(self._read_months(months["latest_daily"], "latest_daily"),
                                    daily_avg_temperature(self._read_months(months["latest_hourly"], "latest_hourly")))
        else:
            redo = self._days_to_redo(previous, months["latest_daily"], dims, daily, hourly).persist()
            self._cached.append(redo)
            forecasts = self._redone(redo, months)
        forecasts = forecasts.where("pc_sect IS NOT NULL").persist()
        self._cached.append(forecasts)
        changes = self.store.write(version, CHANGES, self._changes(forecasts, self._read_months(old_months, FACT), dims))
        if redo is None:
            touched = {int(r[0]) for r in forecasts.select(_month("validity_date")).distinct().collect()}
            fact = fact_rows(forecasts, dims)
        else:
            # Without a change a month stays as it is, unless other values of a forecast can differ.
            altered = changes if self.keep_stored_ties else changes.select("validity_date").unionByName(redo.where("direct").select("validity_date"))
            touched = {int(r[0]) for r in altered.select(_month("validity_date")).distinct().collect()}
            fresh = fact_rows(forecasts.where(_month("validity_date").isin(*touched)), dims)
            locations = dims.dim("dim_location").select(F.col("location_key").alias("dim_location_key"), F.col("postcode").alias("pc_sect"))
            again = redo.select("pc_sect", date_key("validity_date").alias("dim_date_key")).join(broadcast_if_small(locations, dims.rows("dim_location")), "pc_sect")
            kept = self._read_months(old_months, FACT, touched).join(again, ["dim_location_key", "dim_date_key"], "left_anti")
            fact = kept.select(*fresh.columns).unionByName(fresh)
        if not touched:
            return old_months
        self._write_months(fact.withColumn("_month", F.floor(F.col("dim_date_key") / 100).cast("int")), version, FACT)
        return {**old_months, **{str(m): version for m in touched}}

    def _days_to_redo(self, previous: str, months: dict[str, str], dims: Star, daily: DataFrame, hourly: DataFrame) -> DataFrame:
        """(pc_sect, validity_date, previous_date, direct) of stored forecasts that a batch can alter.

        ``direct`` marks the batch's own sectors and dates; the others follow one of them, or get a new location member.
        """
        batch = (daily.select("pc_sect", "validity_date")
                 .unionByName(hourly.select("pc_sect", F.to_date("validity_date_and_time").alias("validity_date")))
                 .where("pc_sect IS NOT NULL").distinct().withColumn("direct", F.lit(True)).persist())
        self._cached.append(batch)
        moved = (dims.dim_location.join(self._table(previous, "dim_location"), "location_key", "left_anti")
                 .select(F.col("postcode").alias("pc_sect"), F.lit(True).alias("moved")).distinct())
        sectors = batch.select("pc_sect").distinct()
        order = Window.partitionBy("pc_sect").orderBy("validity_date")  # a row per date
        stored = (self._read_months(months, "latest_daily").select("pc_sect", "validity_date")
                  .join(broadcast_if_small(sectors), "pc_sect", "left_semi")
                  .join(broadcast_if_small(batch), ["pc_sect", "validity_date"], "left")
                  .withColumn("previous_date", F.lag("validity_date").over(order))
                  .withColumn("follows", F.lag("direct").over(order)))
        return (stored.join(broadcast_if_small(moved), "pc_sect", "left").where("direct OR follows OR moved")
                .select("pc_sect", "validity_date", "previous_date", F.coalesce("direct", "moved", F.lit(False)).alias("direct")))

    def _redone(self, redo: DataFrame, months: dict[str, dict[str, str]]) -> DataFrame:
        """The forecasts of ``redo`` with hourly mean and change, reading only the months and days they need."""
        own, before = (redo.select("pc_sect", F.col(c).alias("v_date")) for c in ("validity_date", "previous_date"))
        days = own.unionByName(before).where("v_date IS NOT NULL").distinct().persist()
        self._cached.append(days)
        needed = {int(r[0]) for r in days.select(_month("v_date")).distinct().collect()}
        hours = self._read_months(months["latest_hourly"], "latest_hourly", needed).withColumn("v_date", F.to_date("validity_date_and_time"))
        means = daily_avg_temperature(hours.join(broadcast_if_small(days), ["pc_sect", "v_date"], "left_semi"))
        rows = self._read_months(months["latest_daily"], "latest_daily", needed).join(broadcast_if_small(redo), ["pc_sect", "validity_date"])
        earlier = means.select("pc_sect", F.col("v_date").alias("previous_date"), F.col("daily_avg").alias("prev_avg"))
        return with_change(rows, means, previous=earlier).select(*DAILY_FEED.names, "daily_avg", "delta")

    def _changes(self, forecasts: DataFrame, old_fact: DataFrame, dims: Star) -> DataFrame:
        """The forecasts that differ from those in ``old_fact``, each with the first kind of change that fits."""
        locations = dims.dim("dim_location").select(F.col("location_key").alias("dim_location_key"), F.col("postcode").alias("pc_sect"))
        # A sector's location members and labels repeat the same forecast.
        old = (old_fact.join(locations, "dim_location_key").groupBy("pc_sect", F.col("dim_date_key").alias("_day"))
               .agg(F.first(F.struct("forecast_issued_at", "avg_temperature_day", "past_day_temperature_delta")).alias("old")))
        differs = lambda new, was: ~F.col(new).eqNullSafe(F.col(f"old.{was}"))
        change = (F.when(F.col("old").isNull(), "added").when(differs("issued_at", "forecast_issued_at"), "revised")
                  .when(differs("daily_avg", "avg_temperature_day"), "mean").when(differs("delta", "past_day_temperature_delta"), "delta"))
        return (forecasts.withColumn("_day", date_key("validity_date")).join(old, ["pc_sect", "_day"], "left")
                .withColumn("change", change).where("change IS NOT NULL").select(*CHANGE_COLUMNS))


def issue_month_batches(daily: DataFrame, hourly: DataFrame, months: int = 12):
    """Split feeds into arrival batches by issue period (``months`` long), oldest first.

    Rows with no issue time come last. Yields (batch_id, daily_rows, hourly_rows).
    """
    def period(df):
        m = F.year("issued_at") * 12 + F.month("issued_at") - 1
        return df.withColumn("_period", F.floor(m / months))
    d, h = period(daily), period(hourly)
    ids = sorted({r[0] for r in d.select("_period").distinct().collect()}
                 | {r[0] for r in h.select("_period").distinct().collect()},
                 key=lambda p: (p is None, p))
    for p in ids:
        cond = F.col("_period").isNull() if p is None else (F.col("_period") == p)
        name = "no-issue" if p is None else f"period-{int(p)}"
        yield name, d.filter(cond).drop("_period"), h.filter(cond).drop("_period")
