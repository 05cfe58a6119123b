"""Column expressions shared by the operators."""

from linetally.functions.columns import (
    client_key,
    contains_term,
    field,
    fields,
    line_tokens,
    is_long_text,
    parse_long,
    request_hour,
    request_time,
    route_of,
    server_of,
    parent_folder,
    receive_day,
    file_name,
    strip_bom,
)

__all__ = [
    "client_key",
    "contains_term",
    "field",
    "fields",
    "line_tokens",
    "is_long_text",
    "parse_long",
    "request_hour",
    "request_time",
    "route_of",
    "server_of",
    "parent_folder",
    "receive_day",
    "file_name",
    "strip_bom",
]
