"""Build small stored tables in a folder for the report jobs."""

import datetime as dt

UTC = dt.timezone.utc

STORED = ("doc_id string, sensor_type int, read_time timestamp, sensor_key string, "
          "measurement float, voltage float")
LOCATIONS = "file_name string, line string"
REGISTRY = "space_id long, municipality int, privacy string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def stored_rows(readings):
    """``(time, key, measurement)`` triples as stored documents with increasing ids."""
    out = []
    for i, (t, key, m) in enumerate(readings):
        type_text = key.split("-")[-1] if "-" in key else "0"
        out.append((f"{i:024x}", int(type_text) if type_text.isdigit() else 0, ts(t), key, m, 2.7))
    return out
