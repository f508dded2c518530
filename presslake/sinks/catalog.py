"""Expose stored tables to SQL as temporary views or as copies in a catalog."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from presslake.sinks.store import Snapshot

# Plain file formats. Any other provider manages its own history when a table is replaced.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def register_views(snapshot: Snapshot, prefix: str = "") -> list[str]:
    """Register every table as a session-scoped temporary view and return the view names."""
    for name in snapshot.table_names():
        snapshot.read(name).createOrReplaceTempView(prefix + name)
    return [prefix + name for name in snapshot.table_names()]


def copy_to_catalog(
    snapshot: Snapshot,
    namespace: str,
    provider: str = "parquet",
    tables: Iterable[str] = (),
) -> None:
    """Create or replace catalog copies of ``tables`` (default: all), preserving partitioning.

    ``provider`` is any table format available in the session, such as ``iceberg``. Plain file
    formats are written to new directories in the store, so republishing deletes nothing and leaves
    earlier copies orphaned. For these formats, a managed table with the same name raises an error,
    because Spark would delete its files.
    """
    spark = snapshot.store.spark
    names = list(tables) or snapshot.table_names()
    is_file_format = provider.lower() in _FILE_FORMATS
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)", {"ns": namespace})
    for target in (f"{namespace}.{name}" for name in names if is_file_format):
        table_type = (
            spark.catalog.tableExists(target)
            and spark.catalog.getTable(target).tableType
        )
        if table_type == "MANAGED":
            raise FileExistsError(
                f"{target} is a managed table; drop it to publish under its name"
            )

    def save_table(name: str, path: str) -> None:
        df = snapshot.read(name)
        spec = snapshot.partitioning(name)
        writer = spec.arrange(df).write.partitionBy(spec.name) if spec else df.write
        options = {"path": path} if is_file_format else {}
        writer.saveAsTable(f"{namespace}.{name}", provider, "overwrite", **options)

    with snapshot.store.transaction() as tx:
        for name in names:
            tx.export(f"published.{namespace}.{name}", partial(save_table, name))
