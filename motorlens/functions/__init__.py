"""Scalar Spark expressions: lenient parsing, VIN check digits, JSON encoding."""

from motorlens.functions.messages import bytes_as_text, encode_json
from motorlens.functions.parsing import (
    blank_to_null,
    is_blank,
    read_as,
    round_half_up,
    to_bool,
    to_date,
    to_date_prefix,
    to_double,
    to_int,
    to_long_strict,
)
from motorlens.functions.vin import vin_is_valid

__all__ = [
    "blank_to_null", "bytes_as_text", "encode_json", "is_blank", "read_as", "round_half_up",
    "to_bool", "to_date", "to_date_prefix", "to_double", "to_int", "to_long_strict", "vin_is_valid",
]
