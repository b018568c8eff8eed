"""Sources: landed response tables, prior lake state and streaming readers."""

from cdcweave.sources.landed import LANDED_SCHEMAS, Landed, read_landed

__all__ = ["LANDED_SCHEMAS", "Landed", "read_landed"]
