"""Sources and sinks: staging feed readers and warehouse tables."""

from layerhouse.sources.staging import read_control, read_feed, read_staging, table_path
from layerhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_control", "read_feed", "read_staging", "table_path"]
