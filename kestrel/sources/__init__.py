"""Sources: rating and duration text with quarantine, catalog tables, Kafka."""

from kestrel.sources.catalog import read_ratings_table, register_table, write_table
from kestrel.sources.duration_text import (
    duration_line_rejects,
    durations_from_lines,
    parse_duration_lines,
    read_duration_text,
)
from kestrel.sources.kafka import (
    KAFKA_RECORD_SCHEMA,
    TERM_TOPICS,
    read_captured_records,
    stream_captured_records,
    stream_kafka,
    subscribe,
    value_lines,
)
from kestrel.sources.socket import stream_socket_lines
from kestrel.sources.rating_text import (
    parse_rating_lines,
    rating_line_rejects,
    ratings_from_lines,
    read_rating_text,
)

__all__ = [
    "KAFKA_RECORD_SCHEMA",
    "TERM_TOPICS",
    "duration_line_rejects",
    "durations_from_lines",
    "parse_duration_lines",
    "parse_rating_lines",
    "rating_line_rejects",
    "ratings_from_lines",
    "read_captured_records",
    "read_duration_text",
    "read_rating_text",
    "read_ratings_table",
    "register_table",
    "stream_captured_records",
    "stream_kafka",
    "stream_socket_lines",
    "subscribe",
    "value_lines",
    "write_table",
]
