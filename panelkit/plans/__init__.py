"""Survey jobs over the input tables.

Each public job is a function ``(spark, root)`` that reads the tables it
needs from the folder ``root`` (``{root}/{table}.parquet``) and returns a
DataFrame.  The jobs are compositions of ``panelkit.operators`` and
``panelkit.functions`` with the study's rule tables passed as arguments.
"""
