"""Landing files rolled by arrival time: borders, order and restarts."""

import datetime as dt
import random

from moteflow.plans.streams import topic_landing_files
from moteflow.streaming import rolling
from tables import UTC

FEED = "topic string, partition int, offset bigint, append_time timestamp, value binary"
START = dt.datetime(2020, 3, 1, tzinfo=UTC)


def record(topic, offset, second, partition=0, text="2020-03-01 00:00:00.000 1-0 20.5 2.70"):
    return topic, partition, offset, START + dt.timedelta(seconds=second), text.encode()


def add(spark, folder, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/topic_feed.parquet")


def expected(rows, span=30):
    """File number, opening second, first and last offset and lines of each file, one record after the other."""
    files = {}
    for topic, partition, offset, at, value in sorted(rows, key=lambda r: r[:4]):
        if value == b"faulty":
            continue
        second = (at - START).total_seconds()
        mine = files.setdefault((topic, partition), [])
        if not mine or second > mine[-1][0] + span:
            mine.append([second, offset, offset, 0])
        mine[-1][2] = offset
        mine[-1][3] += 1
    return sorted((*source, number, *file) for source, mine in files.items() for number, file in enumerate(mine))


def found(table):
    return sorted((r.topic, r.partition, r.file_no, (r.opened_at.replace(tzinfo=UTC) - START).total_seconds(),
                   r.first_offset, r.last_offset, r.n_lines) for r in table.collect())


def test_files_go_on_after_a_restart(spark, tmp_path):
    folder, out = str(tmp_path / "feed"), str(tmp_path / "job")
    # Made-up records: a retried one, a faulty one, and a quiet time.
    first = [record("0", i, s) for i, s in enumerate((0, 10))] + [record("0", 1, 12), record("1", 0, 5), record("1", 1, 90, text="faulty")]
    later = [record("0", i + 2, s) for i, s in enumerate((30, 31, 62))] + [record("2", 7, 1000)]
    add(spark, folder, first)
    assert found(topic_landing_files(spark, folder, out)) == expected(first)
    add(spark, folder, later)
    assert found(topic_landing_files(spark, folder, out)) == expected(first + later)
    landed = tmp_path / "job/files/landing/batch_id=1/open=false/topic=0/partition=0/file_no=0"
    texts = [path.read_text().splitlines() for path in landed.glob("part-*")]
    assert [len(lines) for lines in texts] == [4]


def test_borders_in_blocks_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(rolling, "BLOCK", 5)
    rng = random.Random(3)
    rows, second = [], 0
    for offset in range(300):
        second += rng.choice((0, 0, 1, 7, 31, 80)) if offset < 250 else 0
        # Clocks may be set back, and one partition holds most records.
        rows.append(record("0", offset, second - rng.choice((0, 0, 40)), partition=int(rng.random() < 0.1)))
    records = spark.createDataFrame(rows, FEED).selectExpr("topic", "partition", "offset", "append_time", "string(value) AS line", "bigint(null) AS file_no")
    files = (rolling.with_files(records).groupBy("topic", "partition", "file_no", "opened_at")
             .agg({"*": "count"}).collect())
    want = expected(rows)
    assert sorted((r.partition, r.file_no, r["count(1)"]) for r in files) == sorted((w[1], w[2], w[6]) for w in want)
    assert rolling.with_files(records.limit(0)).count() == 0
