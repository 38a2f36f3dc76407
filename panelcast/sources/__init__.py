"""Readers for the indicator store and the raw files, and the delimited sink."""

from panelcast.sources.tables import Store, read_table
from panelcast.sources.store import current_readings, series_fields, series_wide

__all__ = ["Store", "read_table", "current_readings", "series_fields", "series_wide"]
