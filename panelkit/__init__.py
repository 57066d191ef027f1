"""panelkit: PySpark operators for longitudinal survey and panel data.

The library is organised by what a function returns:

- ``panelkit.functions``: ``Column -> Column`` expression builders (recodes,
  predicates, text repair, date arithmetic, repeatable random numbers).
- ``panelkit.operators``: ``DataFrame -> DataFrame`` operators (panel scans,
  fills, joins, imputation, weights, validation, reports, reshaping).
- ``panelkit.sources``: readers and writers for delivered files, ledgers and
  exports.
- ``panelkit.streaming``: incremental ingestion with Structured Streaming.
- ``panelkit.plans``: the survey jobs, each a function of a Spark session and
  the folder that holds the input tables.
"""

from panelkit.panel import Panel, scan

__all__ = ["Panel", "scan"]
