"""bazaar: marketplace and advertising analytics on Spark DataFrames.

Sub-packages:

* ``sources``   - readers for warehouse tables, landed API pages, worksheet
  exports and mailed attachments, plus report writers.
* ``functions`` - Column-level helpers (parsing, normalising, translating).
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, table
  maintenance, windows, joins).
* ``plans``     - end-to-end jobs: low stock, pricing and margin, content
  audits, card status, clean conversions, ad spend, marketing tables,
  reviews and order lines.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.4.0"
