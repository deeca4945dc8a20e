"""Column functions: JSON access, business time, text helpers."""

from tidemark.functions.json import (
    strict_object, json_string, json_long, json_int, json_decimal, json_present,
    json_is_integral, json_text, json_value_text, object_keys_kept, parse_object_map, map_get,
)
from tidemark.functions.time import (
    parse_local_time, local_wall, local_date, format_local, epoch_millis,
    age_years, stat_time, date_and_hour, window_key, window_text, DAY,
)
from tidemark.functions.text import camel_case_columns, fill_missing

__all__ = [
    "strict_object", "json_string", "json_long", "json_int", "json_decimal", "json_present",
    "json_is_integral", "json_text", "json_value_text", "object_keys_kept",
    "parse_object_map", "map_get",
    "parse_local_time", "local_wall", "local_date", "format_local", "epoch_millis",
    "age_years", "stat_time", "date_and_hour", "window_key", "window_text", "DAY",
    "camel_case_columns", "fill_missing",
]
