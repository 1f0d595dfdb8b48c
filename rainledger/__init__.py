"""rainledger: weather-observation rollups and multi-site order processing on Apache Spark.

Two data applications share one package of DataFrame-in, DataFrame-out operators:

* weather: decode observation messages (batch or Structured Streaming), roll precipitation
  up per station-year and country-year with restart-safe partials, analyse the rollups and
  compare cross-validated linear models fitted to them;
* orders: parse order files, route their lines to the site owning each category, admit
  orders all-or-nothing in file-name order against stock, and derive the closing inventory,
  ledger, audit trail and constraint reports.

Nothing runs at import time; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
