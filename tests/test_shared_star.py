"""A star that outlives the application that loaded it."""

from __future__ import annotations

import os
import subprocess
import sys

from isobar import jobs
from isobar.plans.star import FACT, TABLES, offered_by_star, open_star
from isobar.sources.store import TableStore
from tests.golden import frames

OTHER_APPLICATION = """
import sys
from isobar.plans.star import offered_by_star, open_star
from isobar.session import build_session
spark = build_session(master="local[2]", conf={"spark.ui.showConsoleProgress": "false"})
for row in offered_by_star(spark, sys.argv[1]).collect():
    print("found", *row)
open_star(spark, sys.argv[1])
print("found", *spark.sql("SELECT Get_Wind_Direction(NULL), GET_WIND_CATEGORY(28.5), count(*) FROM Fact_Weather_Forecast").first())
"""


def _feeds(spark, folder, **rows):
    for name, frame in zip(("daily_forecasts", "hourly_forecasts"), frames(spark, **rows)):
        frame.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_another_application_reads_the_star_by_name(spark, scratch):
    feeds, place = f"{scratch}/feeds", f"{scratch}/star"
    _feeds(spark, feeds)
    listed = {(r.name, r.kind, r.rows) for r in jobs.shared_star(spark, feeds, place).collect()}
    star = jobs.current_star(spark, feeds, place)
    assert listed == {(name, "table", star.table(name).count()) for name in TABLES} | {
        ("get_wind_direction", "function", None), ("get_wind_category", "function", None)}
    assert not [v for v in spark.catalog.listTables() if v.name.startswith("staging")]

    script = os.path.join(scratch, "other.py")
    with open(script, "w") as file:
        file.write(OTHER_APPLICATION)
    root = os.path.dirname(os.path.dirname(os.path.abspath(jobs.__file__)))
    done = subprocess.run([sys.executable, script, place], capture_output=True, text=True, timeout=300, cwd=scratch,
                          env={**os.environ, "PYTHONPATH": root})
    found = [line.split()[1:] for line in done.stdout.splitlines() if line.startswith("found")]
    assert sorted(found[:-1]) == sorted([str(x) for x in row] for row in listed), done.stderr[-2000:]
    assert found[-1] == ["Unknown", "Gale", str(star.fact.count())]


def test_only_a_changed_feed_is_loaded_again(spark, scratch):
    feeds, place = f"{scratch}/feeds", f"{scratch}/star"
    _feeds(spark, feeds)
    store = TableStore(spark, place)
    jobs.shared_star(spark, feeds, place)
    before = {r.name: r.rows for r in jobs.shared_star(spark, feeds, place).collect()}
    assert len(store.committed_versions()) == 1
    _feeds(spark, feeds)  # the same rows once more, as a feed that is sent again
    after = {r.name: r.rows for r in jobs.shared_star(spark, feeds, place).collect()}
    assert len(store.committed_versions()) == 2 and after == before
    session = spark.newSession()
    open_star(session, place)
    assert session.table(FACT).count() == before[FACT] and offered_by_star(spark, place).count() == 7
