"""Reading source tables and writing stage, warehouse and collection tables."""

from tessera.sources.tables import (
    read_table, read_tables, read_csv, append_rows,
    define_table, add_column, define_view, sql_transform, write_csv,
)
from tessera.sources.publish import (
    copy_table, stage_tables, publish_version, read_published, reconcile_counts,
    new_version_path, register_version, register_versions, write_version, current_path,
)
from tessera.sources.collections import (
    append_to_collection, read_collection,
)
