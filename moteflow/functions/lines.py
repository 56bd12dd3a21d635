"""Parse sensor text lines and feed records into typed readings.

A raw line is ``date time key measurement voltage``; a tagged line puts the
sensor-type tag in front of it; a feed record carries a raw line as UTF-8
bytes.  Each parser adds one struct column whose ``reason`` field is null
for a good line and otherwise names the first check the line fails, so a
single pass over the input feeds both the readings table and its rejects.

Everything is built from Spark column expressions, so parsing stays inside
whole-stage codegen.  The work is staged over several projections: each
intermediate (the field array, the field texts, the parsed values) is
referenced by more than one later check, so Catalyst keeps it as its own
projection and computes it once per row rather than inlining it into every
branch of the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end with \z, since $ would also accept a line break at the end.
# Date and time after the bare-dot repair: 1 to 6 fraction digits are required, and seconds below 60.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\.\d{1,6}\z"
# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A sensor key: sensor number, a dash, then the type number.
KEY_PATTERN = r"^\d+-\d+\z"
# An unsigned integer such as a sensor-type tag.
INTEGER_PATTERN = r"^\d+\z"

# Reasons, in the order the checks run.
RAW_REASONS = ("fields", "time", "key", "type", "measurement", "voltage")
TAGGED_REASONS = ("fields", "tag", "time", "key", "type", "measurement", "voltage", "mismatch")
TOPIC_REASONS = ("encoding", "fields", "time", "key", "type", "measurement", "voltage", "mismatch")

_P = "_parse_"


def strip_blanks(line: Column) -> Column:
    """Trim leading and trailing blanks and carriage returns."""
    return F.regexp_replace(line, r"^[ \r]+|[ \r]+\z", "")


def split_fields(line: Column) -> Column:
    """Split on single spaces; two spaces in a row give an empty field."""
    return F.split(line, " ")


def repair_bare_dot(time_text: Column) -> Column:
    """A time that ends in a bare dot gets three zero fraction digits."""
    return F.regexp_replace(time_text, r"\.\z", ".000")


def utc_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` text (already checked) read as a UTC time; null if impossible."""
    return F.try_make_timestamp(
        F.substring(text, 1, 4).try_cast("int"), F.substring(text, 6, 2).try_cast("int"),
        F.substring(text, 9, 2).try_cast("int"), F.substring(text, 12, 2).try_cast("int"),
        F.substring(text, 15, 2).try_cast("int"), F.substring(text, 18, 9).try_cast("decimal(8,6)"),
        F.lit("UTC"))


def finite_number(text: Column, value: Column) -> Column:
    """``value`` (``text`` cast to double) when ``text`` is a decimal number and finite."""
    return F.when(text.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _c(name: str) -> Column:
    return F.col(_P + name)


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    return df.withColumns({_P + k: v for k, v in cols.items()})


def _parse_reading(df: DataFrame, first: int, lead: list[tuple[Column, str]],
                   tail: list[tuple[Column, str]], out: str) -> DataFrame:
    """Parse the five raw-line fields starting at ``first`` of the staged field array."""
    f = _c("fields")
    df = _stage(df, date=F.get(f, first), time=F.get(f, first + 1), key=F.get(f, first + 2),
                mtext=F.get(f, first + 3), vtext=F.get(f, first + 4))
    df = _stage(df, ttext=F.concat_ws(" ", _c("date"), repair_bare_dot(_c("time"))),
                key_ok=_c("key").rlike(KEY_PATTERN),
                mval=_c("mtext").try_cast("double"), vval=_c("vtext").try_cast("double"))
    df = _stage(
        df,
        read_time=F.when(_c("ttext").rlike(TIME_PATTERN), utc_timestamp(_c("ttext"))),
        sensor_id=F.when(_c("key_ok"), F.substring_index(_c("key"), "-", 1).try_cast("bigint")),
        type_no=F.when(_c("key_ok"), F.substring_index(_c("key"), "-", -1).try_cast("bigint")),
        type_text=F.substring_index(_c("key"), "-", -1),
        measurement=finite_number(_c("mtext"), _c("mval")),
        voltage=finite_number(_c("vtext"), _c("vval")),
    )
    checks = lead + [
        (_c("read_time").isNull(), "time"),
        (_c("sensor_id").isNull(), "key"),
        # A key can name a type of any length; one too large for an integer is none of the four either.
        (_c("type_no").isNull() | ~_c("type_no").between(0, 3), "type"),
        (_c("measurement").isNull(), "measurement"),
        (_c("voltage").isNull(), "voltage"),
    ] + tail
    reason = None
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    parsed = F.struct(
        _c("read_time").alias("read_time"), _c("sensor_id").alias("sensor_id"),
        _c("type_no").cast("int").alias("sensor_type"), _c("type_text").alias("type_text"),
        _c("measurement").alias("measurement"), _c("voltage").alias("voltage"), reason.alias("reason"))
    scratch = [c for c in df.columns if c.startswith(_P)]
    return df.withColumn(out, parsed).drop(*scratch)


def with_raw_reading(df: DataFrame, line: str = "line", out: str = "p") -> DataFrame:
    """Add struct ``out``: the five-field raw line in column ``line`` parsed, with a ``reason``."""
    df = _stage(df, fields=split_fields(strip_blanks(F.col(line))))
    return _parse_reading(df, 0, [(F.size(_c("fields")) != 5, "fields")], [], out)


def with_tagged_reading(df: DataFrame, line: str = "line", allow_extra_fields: bool = False,
                        out: str = "p") -> DataFrame:
    """Add struct ``out``: the tagged line ``<tag> <raw line>`` parsed, with a ``reason``.

    With ``allow_extra_fields`` a line longer than six fields is judged on its
    first six, so lines of the older eight-field layout (with two trailing
    fields that carry no meaning) are accepted.
    """
    df = _stage(df, fields=split_fields(strip_blanks(F.col(line))))
    df = _stage(df, tag_text=F.get(_c("fields"), 0))
    df = _stage(df, tag=F.when(_c("tag_text").rlike(INTEGER_PATTERN), _c("tag_text").try_cast("bigint")))
    n = F.size(_c("fields"))
    bad_count = (n < 6) if allow_extra_fields else (n != 6)
    lead = [(bad_count, "fields"), (_c("tag").isNull() | ~_c("tag").between(0, 3), "tag")]
    tail = [(_c("type_no") != _c("tag"), "mismatch")]
    return _parse_reading(df, 1, lead, tail, out)


def with_topic_reading(df: DataFrame, topic: str = "topic", value: str = "value", out: str = "p") -> DataFrame:
    """Add struct ``out``: a feed-topic record (UTF-8 raw line) parsed, with a ``reason``.

    The record is faulty when its bytes are not UTF-8 (``encoding``), when the
    text is not a valid raw line, or when the key's type, as text, differs
    from the topic (``mismatch``).
    """
    df = _stage(df, text=F.col(value).cast("string"))
    df = _stage(df, utf8=F.is_valid_utf8(_c("text")), fields=split_fields(strip_blanks(_c("text"))))
    lead = [(~_c("utf8"), "encoding"), (F.size(_c("fields")) != 5, "fields")]
    tail = [(_c("type_text") != F.col(topic), "mismatch")]
    return _parse_reading(df, 0, lead, tail, out)


def keep_valid(parsed: DataFrame, *keep: str, out: str = "p") -> DataFrame:
    """Rows that parsed cleanly: ``keep`` columns plus the flattened reading fields.

    The split is a generator over a zero-or-one element array rather than a
    filter: a filter on the reason would be pushed below the staged
    projections with the whole parse inlined into it, and so recomputed
    for every check.
    """
    good = F.filter(F.array(F.col(out)), lambda p: p["reason"].isNull())
    return parsed.select(*keep, F.inline(good)).drop("reason")


def keep_faulty(parsed: DataFrame, *keep: str, out: str = "p") -> DataFrame:
    """Rows that failed a check: ``keep`` columns plus the first failing ``reason``."""
    row = F.struct(*[F.col(k) for k in keep], F.col(out)["reason"].alias("reason"))
    bad = F.filter(F.array(row), lambda r: r["reason"].isNotNull())
    return parsed.select(F.inline(bad))


def tag_topic_record(topic: Column, value: Column) -> Column:
    """Landing-line text of a topic record: the topic, then the first five pieces.

    The value is split on single spaces without trimming; later pieces are
    dropped.  Records that are not UTF-8 or have fewer than five pieces give
    null.
    """
    text = value.cast("string")
    pieces = F.split(text, " ")
    line = F.concat_ws(" ", topic, F.array_join(F.slice(pieces, 1, 5), " "))
    return F.when(F.is_valid_utf8(text) & (F.size(pieces) >= 5), line)
