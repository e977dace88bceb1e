"""A PySpark sales data lake with Raw, quarantine, Silver and Gold layers, and audits for each."""

__version__ = "0.1.0"
