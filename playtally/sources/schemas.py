"""Explicit schemas for the input tables.

Schemas are never inferred: IDs such as ``00000042`` or ``00000e17`` look numeric but must remain
strings. Timestamps use ``timestamp_ntz``, so results don't depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PLAY_FIELDS = {
    "user_id": _STRING_TYPE,
    "song_id": _STRING_TYPE,
    "played_at": _TIMESTAMP_TYPE,
    "duration_sec": IntegerType(),
}
_SONG_DETAIL_FIELDS = {
    "title": _STRING_TYPE,
    "artist": _STRING_TYPE,
    "genre": _STRING_TYPE,
    "mood": _STRING_TYPE,
}
_LINES_SCHEMA = _table(
    file_name=_STRING_TYPE, line_no=LongType(), line_text=_STRING_TYPE
)

PLAY_COLUMNS = tuple(_PLAY_FIELDS)
SONG_DETAIL_COLUMNS = tuple(_SONG_DETAIL_FIELDS)
SONG_COLUMNS = ("song_id", *SONG_DETAIL_COLUMNS)

# Name and type of the partition column for stored play tables.
DATE_PARTITION = ("play_date", "date")

SCHEMAS = {
    "listening_logs": _table(**_PLAY_FIELDS),
    "songs_metadata": _table(song_id=_STRING_TYPE, **_SONG_DETAIL_FIELDS),
    "incoming_plays": _table(**_PLAY_FIELDS, received_at=_TIMESTAMP_TYPE),
    "song_updates": _table(
        update_id=LongType(),
        song_id=_STRING_TYPE,
        changed_at=_TIMESTAMP_TYPE,
        removed=BooleanType(),
        **_SONG_DETAIL_FIELDS
    ),
    "user_preferences": _table(
        user_id=_STRING_TYPE,
        dimension=_STRING_TYPE,
        category=_STRING_TYPE,
        weight=DoubleType(),
    ),
    "log_csv_lines": _LINES_SCHEMA,
    "song_csv_lines": _LINES_SCHEMA,
    "catalog_terms": _table(term=_STRING_TYPE, dimension=_STRING_TYPE),
    "erasure_requests": _table(
        request_id=LongType(), user_id=_STRING_TYPE, requested_at=_TIMESTAMP_TYPE
    ),
}
