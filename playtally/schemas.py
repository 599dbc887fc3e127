"""Schema definitions for all of the library's inputs."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# Columns of the three delivered feeds, in file order.
USER_FIELDS = {
    "user_id": "bigint",
    "user_name": "string",
    "user_age": "int",
    "user_country": "string",
    "created_at": "date",
}
SONG_FIELDS = {
    "id": "bigint",
    "track_id": "string",
    "artists": "string",
    "album_name": "string",
    "track_name": "string",
    "popularity": "string",
    "duration_ms": "string",
    "explicit": "string",
    "danceability": "string",
    "energy": "string",
    "key": "string",
    "loudness": "string",
    "mode": "string",
    "speechiness": "string",
    "acousticness": "string",
    "instrumentalness": "double",
    "liveness": "string",
    "valence": "string",
    "tempo": "double",
    "time_signature": "double",
    "track_genre": "string",
}
PLAY_FIELDS = {"user_id": "bigint", "track_id": "string", "listen_time": "timestamp"}

# Raw plays: the timestamp is an unparsed string, and lineage columns identify the source file.
RAW_PLAY_FIELDS = {
    **PLAY_FIELDS,
    "listen_time": "string",
    "source_no": "int",
    "delivery_date": "date",
}
# Export snapshots in a single table, each dated by the first delivery that included it.
USER_EXPORT_FIELDS = {**USER_FIELDS, "export_date": "date"}
SONG_EXPORT_FIELDS = {**SONG_FIELDS, "export_date": "date"}
# Write capacity, in items per second, of each table in the external key-value store.
CAPACITY_FIELDS = {"kpi": "string", "write_capacity": "int"}
# One row per file in a delivery.
MANIFEST_FIELDS = {
    "delivery_date": "date",
    "path": "string",
    "header": "string",
    "arrived_at": "timestamp",
}
# Unparsed CSV files, one row per line.
LINE_FIELDS = {"path": "string", "line_no": "bigint", "line": "string"}


def to_ddl(fields: Fields) -> str:
    """Format ``fields`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
