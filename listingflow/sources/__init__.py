"""Readers and decoders: tables, landed CSV lines, topic messages and cells."""

from listingflow.sources.tables import read_table, table_path
from listingflow.sources.messages import decode_messages
from listingflow.sources.cells import (
    latest_cell_versions, cells_to_rows, rows_to_cells,
)

__all__ = [
    "read_table", "table_path",
    "decode_messages", "latest_cell_versions", "cells_to_rows", "rows_to_cells",
]
