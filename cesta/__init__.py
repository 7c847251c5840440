"""cesta: a Spark engine for household food-and-welfare surveys and regional economic accounts.

The raw inputs are a person-level survey (every answer typed as text) and a regional accounts
file (decimal-comma numbers as text).  The library cleans them, normalises them into an
eleven-table model of regions, households, people and economic indicators, audits that model,
and reports how child hunger, food access, private health care, diet and schooling vary with
household income and with a region's economy.

Everything runs as DataFrame / Spark SQL jobs; see README.md for the layout.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
