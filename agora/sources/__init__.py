"""Sources: declared schemas, readers and the raw ingest jobs."""

from agora.sources.raw import Raw, SchemaMismatch, load_raw, raw_from_catalog, raw_from_frames, read_table
from agora.sources.schemas import KEYS, TABLES

__all__ = [
    "KEYS",
    "TABLES",
    "Raw",
    "SchemaMismatch",
    "load_raw",
    "raw_from_catalog",
    "raw_from_frames",
    "read_table",
]
