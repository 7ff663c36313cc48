"""A keyed table in the SQL catalog, kept up to date while an ingestion writes it.

``<name>_writes`` is a catalog table with one partition for each finished
micro-batch and each bucket of the latest snapshot, over the files where they
lie.  The view ``<name>`` has the ten reader columns and one row per row key,
by last write.  Views over it, such as counts per model, see every new batch
without being created again or refreshed.

New partitions are added before old ones go.  In between, readers see some rows
twice, which changes nothing: the last write of a row key is the same row.
"""

from listingflow.schema import TABLE_COLUMNS
from listingflow.streaming.keyed_table import KeyedTable


class LiveCatalogTable:
    """The catalog table and view ``name`` over ``table``."""

    def __init__(self, table: KeyedTable, name: str):
        self.table, self.name, self.spark = table, name, table.spark

    def create_if_absent(self) -> "LiveCatalogTable":
        """Creates table and view unless they exist, and shows the rows already stored."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.table.batch_schema)
        fields = ", ".join(f"`{f.name}`" for f in self.table.batch_schema if f.name != "rowkey" and f.name not in self.table.order)
        order = ", ".join(f"`{c}`" for c in self.table.order)
        place = f"{self.table.root}/catalog".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name}_writes ({columns}, part STRING) USING parquet PARTITIONED BY (part) LOCATION '{place}'")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT rowkey, {', '.join(f'last.`{c}`' for c in TABLE_COLUMNS[1:])} "
                       f"FROM (SELECT rowkey, max(struct({order}, {fields})) AS last FROM {self.name}_writes WHERE rowkey IS NOT NULL GROUP BY rowkey)")
        self.refresh()
        return self

    def refresh(self, batch_id: int = None) -> None:
        """Shows what is finished now; meant to run after each micro-batch and each compaction."""
        pointer = self.table._pointer()
        through = -1 if pointer is None else pointer["through_batch"]
        wanted = {f"batch {n}": self.table._folder(n) for n in self.table._batch_ids(through)}
        if pointer is not None:
            wanted |= {f"snapshot {folder.rpartition('snapshots/')[2]}": folder for folder in pointer["buckets"] or [pointer["path"]]}
        shown = {row[0].removeprefix("part=") for row in self.spark.sql(f"SHOW PARTITIONS {self.name}_writes").collect()}
        names = {_escaped(part): part for part in wanted}
        if new := [names[part] for part in names if part not in shown]:
            places = " ".join(f"PARTITION (part = {_quoted(part)}) LOCATION {_quoted(wanted[part])}" for part in new)
            self.spark.sql(f"ALTER TABLE {self.name}_writes ADD IF NOT EXISTS {places}")
        if old := [part for part in shown if part not in names]:
            gone = ", ".join(f"PARTITION (part = {_quoted(_unescaped(part))})" for part in old)
            self.spark.sql(f"ALTER TABLE {self.name}_writes DROP IF EXISTS {gone}")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _escaped(part: str) -> str:
    """A partition value as SHOW PARTITIONS writes it."""
    return part.replace("=", "%3D").replace("/", "%2F")


def _unescaped(part: str) -> str:
    return part.replace("%3D", "=").replace("%2F", "/")
