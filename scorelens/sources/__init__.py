"""Reading and writing the evaluation tables."""

from scorelens.sources.storage import new_output_dir, path_exists, shared_dir, write_all
from scorelens.sources.tables import EvalTables, conform, load_table, load_tables, spread, table_path
from scorelens.sources.writes import append_prompts, append_table, assign_ids, insert_if_absent, new_rows

__all__ = [
    "EvalTables",
    "append_prompts",
    "append_table",
    "assign_ids",
    "conform",
    "insert_if_absent",
    "load_table",
    "load_tables",
    "new_output_dir",
    "new_rows",
    "path_exists",
    "shared_dir",
    "spread",
    "table_path",
    "write_all",
]
