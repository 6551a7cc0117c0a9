"""The order feed over small files made up for the test, against what a plain reading keeps."""

import os

import pytest
from ledgerflow.streaming import order_feed as feed

FILES = {
    "a.csv": ["Order_Id,Customer,region,sales", "1,Ann,West,10.5", '2,"Bo, Ltd",East,3', "", "3,Cy,West,-4", "4,Di,West,0"],
    "b.csv": ["5,Ed,,7", "6,Flo,East,", "7,Gus,East,many", "99999999999,Hal,West,2"],
    "c.csv": ["1,Ann,West,10.5", "8,Ida,East,1.25,more"],
}
KEPT = [(1, "Ann", "West", 10.5), (2, "Bo, Ltd", "East", 3.0), (5, "Ed", None, 7.0), (None, "Hal", "West", 2.0),
        (1, "Ann", "West", 10.5), (8, "Ida", "East", 1.25)]


def drop(folder, *names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(FILES[name]) + "\n")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seconds", [300, 0.5])
def test_restarts_neither_lose_nor_repeat_records(spark, scratch, seconds):
    places = [f"{scratch}/{part}" for part in ("drop", "out", "checkpoint")]
    drop(places[0], "a.csv", "b.csv")
    feed.start_feed(spark, *places, seconds=seconds)
    feed.start_feed(spark, *places, seconds=seconds)
    assert len(rows(feed.read_feed_output(spark, places[1]))) == 4
    drop(places[0], "c.csv")
    feed.start_feed(spark, *places, seconds=seconds)
    want = sorted(((*r, 2 * r[3]) for r in KEPT), key=repr)
    assert rows(feed.read_feed_output(spark, places[1])) == want
    lines = spark.createDataFrame([(line,) for part in FILES.values() for line in part], "line string")
    assert rows(feed.replay_lines(lines)) == want


def test_running_totals_by_region(spark, scratch):
    places = [f"{scratch}/{part}" for part in ("drop", "out", "checkpoint")]
    for name in FILES:
        drop(places[0], name)
        feed.start_region_totals(spark, *places)
    assert rows(feed.read_region_totals(spark, places[1])) == sorted(
        [("West", 3, 23.0), ("East", 2, 4.25), (None, 1, 7.0)], key=repr)


def test_many_files_are_listed_in_few_tasks(spark, scratch):
    for k in range(90):
        drop(f"{scratch}/drop/{k}", "b.csv")
    records = feed.read_feed_stream(spark, f"{scratch}/drop")
    queries = []

    def start():
        queries.append(records.writeStream.format("noop").option("checkpointLocation", f"{scratch}/checkpoint")
                       .trigger(availableNow=True).start())
        return queries[-1]

    feed.drain(start, 300)
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(stage) for query in queries for job in seen.getJobIdsForGroup(str(query.runId))
              for stage in seen.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 64


def test_hundreds_of_small_files_share_a_batch(spark, scratch):
    os.makedirs(f"{scratch}/drop")
    for k in range(510):
        with open(f"{scratch}/drop/{k}.csv", "w") as out:
            out.write(f"{k},Ann,West,1\n")
    feed.start_feed(spark, f"{scratch}/drop", f"{scratch}/out", f"{scratch}/checkpoint")
    assert feed.read_feed_output(spark, f"{scratch}/out").count() == 510
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
