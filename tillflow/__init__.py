"""tillflow: retail sales landing files to analytics-ready marts, on Spark.

Landed sales CSV objects are validated against the mandatory sales columns,
bad files are set aside, extra columns are folded, sales are typed, joined to
the customer, store and sales-team dimensions and summarised into customer
and sales-team marts.  A file ledger keeps batch and incremental runs safe to
repeat.  Every step is a DataFrame-to-DataFrame function; I/O sits at the
edges in ``sources`` and ``sinks``; composed jobs live in ``plans`` and
``streaming``.
"""

__all__ = ["schema"]
