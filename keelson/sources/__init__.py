"""Readers and writers: named platform tables, CSV/JSON stages and table sinks."""
from keelson.sources.sinks import (
    clustered,
    mounted_folder,
    new_table_path,
    shared_dir,
    write_clustered,
    write_json_by_key,
    write_table,
)
from keelson.sources.stages import read_csv_stage, read_json_stage, write_json_lines
from keelson.sources.tables import TableSet, read_table

__all__ = [
    "TableSet",
    "clustered",
    "mounted_folder",
    "new_table_path",
    "read_csv_stage",
    "read_json_stage",
    "read_table",
    "shared_dir",
    "write_clustered",
    "write_json_by_key",
    "write_json_lines",
    "write_table",
]
