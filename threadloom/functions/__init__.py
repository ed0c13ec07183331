"""Column expressions shared by the operators. All are built-in Spark expressions."""

from threadloom.functions.flags import deleted_flag, has_visible_char
from threadloom.functions.jsontext import json_kind, json_preview, json_valid, strict_json_options
from threadloom.functions.text import strip_unicode
from threadloom.functions.times import instant_micros

__all__ = [
    "deleted_flag",
    "has_visible_char",
    "json_kind",
    "json_preview",
    "json_valid",
    "strict_json_options",
    "strip_unicode",
    "instant_micros",
]
