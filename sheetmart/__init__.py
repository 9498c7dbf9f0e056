"""sheetmart: turn raw spreadsheet sheets into clean, related model tables on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
building blocks (``functions``, ``operators``), table sources and sinks
(``sources``), the dental benefits model built from them (``plans``) and its
continuous variants (``streaming``).
"""

__version__ = "0.1.0"
