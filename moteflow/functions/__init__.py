"""Column expressions: line parsing, exact rounding, time alignment, domains."""

from moteflow.functions.domain import (
    MUNICIPALITY_CODES,
    NIGHT_THRESHOLD,
    SENSOR_TYPES,
    SLOT_PERIOD_DAYS,
    STATS_PERIOD_DAYS,
    day_night_label,
    normal_privacy,
    type_name,
)
from moteflow.functions.lines import (
    tag_topic_record,
    with_raw_reading,
    with_tagged_reading,
    with_topic_reading,
)
from moteflow.functions.numbers import is_finite, round_tenth
from moteflow.functions.timeparts import align_micros, slot_of_day, utc_day

__all__ = [
    "MUNICIPALITY_CODES", "NIGHT_THRESHOLD", "SENSOR_TYPES", "SLOT_PERIOD_DAYS",
    "STATS_PERIOD_DAYS", "day_night_label", "normal_privacy", "type_name",
    "tag_topic_record", "with_raw_reading", "with_tagged_reading", "with_topic_reading",
    "is_finite", "round_tenth", "align_micros", "slot_of_day", "utc_day",
]
