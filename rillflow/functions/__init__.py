"""Column-level rules: JSON field decoding and time conversions."""

from rillflow.functions.messages import (
    JSON_READ_OPTIONS,
    long_field,
    message_text,
    parse_object,
    parsed_ok,
    reject_reason,
    string_field,
    zoneless_millis,
)
from rillflow.functions.timecols import (
    EPOCH_NTZ,
    floor_micros,
    instant_to_utc_ntz,
    micros_to_ntz,
    ntz_to_instant,
    ntz_to_micros,
)

__all__ = [
    "JSON_READ_OPTIONS",
    "EPOCH_NTZ",
    "floor_micros",
    "instant_to_utc_ntz",
    "long_field",
    "message_text",
    "micros_to_ntz",
    "ntz_to_instant",
    "ntz_to_micros",
    "parse_object",
    "parsed_ok",
    "reject_reason",
    "string_field",
    "zoneless_millis",
]
