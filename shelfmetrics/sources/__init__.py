"""Reading and writing the retail tables."""

from shelfmetrics.sources.tables import (
    SCHEMAS,
    RetailTables,
    read_table,
)
