"""The place hierarchy: sensor -> space -> municipality -> city.

Location files give, one file per space, the sensors of that space with
their coordinates; the space registry gives each space's municipality and
privacy class.  These operators parse the files into a sensor dimension,
normalise the registry into a space dimension, and report the faults that
would otherwise make readings fall silently out of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moteflow.functions.domain import MUNICIPALITY_CODES, normal_privacy
from moteflow.functions.lines import INTEGER_PATTERN, strip_blanks

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
SPACE_FILE_PATTERN = r"space_(\d+)\.[^/]*\z"


def space_of_file(file_name) -> F.Column:
    """The space id: the number in a ``space_<id>.txt`` file name."""
    return F.regexp_extract(file_name, SPACE_FILE_PATTERN, 1).try_cast("bigint")


def location_lines(locations: DataFrame) -> DataFrame:
    """Classify location lines: ``(file_name, line)`` -> parsed fields and ``reason``.

    A line is valid when, trimmed of blanks and carriage returns, it has
    exactly three single-space-separated fields: an integer sensor and two
    decimal coordinates.  The field array and texts are staged in their own
    projections so each is computed once per line.
    """
    df = locations.select("file_name", "line",
                          space_of_file(F.col("file_name")).alias("space_id"),
                          F.split(strip_blanks(F.col("line")), " ").alias("_loc_fields"))
    f = F.col("_loc_fields")
    df = df.withColumns({"_loc_n": F.size(f), "_loc_s": F.get(f, 0), "_loc_x": F.get(f, 1),
                         "_loc_y": F.get(f, 2)})
    df = df.withColumns({
        "sensor_id": F.when(F.col("_loc_s").rlike(INTEGER_PATTERN), F.col("_loc_s").try_cast("bigint")),
        "x": F.when(F.col("_loc_x").rlike(DECIMAL_PATTERN), F.col("_loc_x").try_cast("double")),
        "y": F.when(F.col("_loc_y").rlike(DECIMAL_PATTERN), F.col("_loc_y").try_cast("double")),
    })
    reason = (
        F.when(F.col("space_id").isNull(), "file")
        .when(F.col("_loc_n") != 3, "fields")
        .when(F.col("sensor_id").isNull(), "sensor")
        .when(F.col("x").isNull(), "x")
        .when(F.col("y").isNull(), "y")
    )
    return df.select("file_name", "line", "space_id", "sensor_id", "x", "y", reason.alias("reason"))


def _split_by_reason(lines: DataFrame, valid: bool, columns: list[str]) -> DataFrame:
    # A generator over a zero-or-one element array, not a filter, so that the
    # parse is not inlined into a pushed-down predicate.
    row = F.struct(*columns, "reason")
    keep = F.filter(F.array(row), lambda r: r["reason"].isNull() if valid else r["reason"].isNotNull())
    return lines.select(F.inline(keep)).select(*columns, *([] if valid else ["reason"]))


def valid_locations(locations: DataFrame) -> DataFrame:
    """Valid location lines as ``(sensor_id, space_id, x, y)``; repeats are kept."""
    return _split_by_reason(location_lines(locations), True, ["sensor_id", "space_id", "x", "y"])


def faulty_locations(locations: DataFrame) -> DataFrame:
    """Location lines that place no sensor, with the first reason each fails."""
    return _split_by_reason(location_lines(locations), False, ["file_name", "line"])


def placements(locations: DataFrame) -> DataFrame:
    """One placement per sensor: ``(sensor_id, space_id, x, y)``.

    A sensor listed several times is placed in the lowest space id, then the
    smallest x, then the smallest y.  ``min`` over a struct compares field by
    field and aggregates partially on each partition before the shuffle.
    """
    best = F.min(F.struct("space_id", "x", "y")).alias("p")
    return (valid_locations(locations).groupBy("sensor_id").agg(best)
            .select("sensor_id", "p.space_id", "p.x", "p.y"))


def spaces(registry: DataFrame) -> DataFrame:
    """The space dimension: municipality as given, privacy normalised."""
    return registry.select(
        F.col("space_id").cast("bigint").alias("space_id"),
        F.col("municipality").cast("int").alias("municipality"),
        normal_privacy(F.col("privacy")).alias("privacy"),
    )


def space_listing(placed: DataFrame, space_dim: DataFrame) -> DataFrame:
    """Placed sensors with their space's municipality and privacy (null if unregistered)."""
    return (placed.join(space_dim, "space_id", "left")
            .select("sensor_id", "space_id", "x", "y", "municipality", "privacy"))


def duplicate_placements(locations: DataFrame) -> DataFrame:
    """Sensors with more than one valid location line, and the space chosen for each."""
    return (valid_locations(locations).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct("space_id").alias("n_spaces"),
                 F.min("space_id").alias("chosen_space"))
            .where(F.col("n_lines") > 1))


def located_spaces(locations: DataFrame) -> DataFrame:
    """Distinct space ids named by location files."""
    return (locations.select(space_of_file(F.col("file_name")).alias("space_id"))
            .where(F.col("space_id").isNotNull()).distinct())


def unregistered_spaces(locations: DataFrame, registry: DataFrame) -> DataFrame:
    """Spaces with location files whose registry entry is missing or unusable.

    ``problem`` is the first that applies of ``missing`` (no registry row),
    ``municipality`` (null code) and ``privacy`` (not public or private after
    normalising).  ``n_sensors`` counts the sensors placed there.
    """
    reg = registry.select(
        F.col("space_id").cast("bigint").alias("space_id"),
        F.lit(True).alias("registered"),
        F.col("municipality"),
        normal_privacy(F.col("privacy")).alias("privacy"),
    )
    counts = placements(locations).groupBy("space_id").agg(F.count(F.lit(1)).alias("n"))
    problem = (
        F.when(F.col("registered").isNull(), "missing")
        .when(F.col("municipality").isNull(), "municipality")
        .when(F.col("privacy").isNull(), "privacy")
    )
    return (located_spaces(locations).join(reg, "space_id", "left")
            .join(counts, "space_id", "left")
            .select("space_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sensors"),
                    problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def assign_by_hash(space_ids: DataFrame, seed: int = 0) -> DataFrame:
    """Reproducible pseudo-random municipality and privacy for each space.

    ``h`` is the first eight hex digits of MD5 of ``'<seed>:<space_id>'``
    read as an unsigned number; the municipality is the code at position
    ``h mod 19`` and the space is private when ``h div 19`` is even.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("space_id").cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    codes = F.array(*[F.lit(c) for c in MUNICIPALITY_CODES])
    n = len(MUNICIPALITY_CODES)
    return space_ids.select(
        F.col("space_id").cast("bigint").alias("space_id"),
        F.element_at(codes, (F.pmod(h, F.lit(n)) + 1).cast("int")).alias("municipality"),
        F.when(F.pmod(F.floor(h / F.lit(n)), F.lit(2)) == 0, "private").otherwise("public").alias("privacy"),
    )


def dispatch_audit(locations: DataFrame, id_count: int) -> DataFrame:
    """Sensor ids that are not placed exactly once, against the expected ids 1..``id_count``.

    ``problem`` is ``range`` (placed but not expected), ``unplaced`` (expected,
    in no valid location line) or ``repeated`` (expected, in several);
    ``n_lines`` counts the valid lines that name the id.  Lines are counted
    before they meet the expected ids, which are generated on the executors.
    """
    expected = locations.sparkSession.range(1, id_count + 1).select(F.col("id").alias("sensor_id"), F.lit(True).alias("expected"))
    counts = valid_locations(locations).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce("_n", F.lit(0))
    problem = F.when(F.col("expected").isNull(), "range").when(n == 0, "unplaced").when(n > 1, "repeated")
    return (counts.join(expected, "sensor_id", "full").select("sensor_id", n.alias("n_lines"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def attach_places(readings: DataFrame, placed: DataFrame, space_dim: DataFrame) -> DataFrame:
    """Readings with space, municipality and privacy; unplaced sensors keep nulls."""
    return (readings.join(placed.select("sensor_id", "space_id"), "sensor_id", "left")
            .join(space_dim, "space_id", "left"))
