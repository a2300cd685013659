"""bahi: bookkeeping and GST analytics as Spark DataFrame jobs.

Operators are pure ``DataFrame -> DataFrame`` functions over the book tables
(sales and purchase documents, payments, the cash ledger, expenses, salary and
the tax tables). Jobs in :mod:`bahi.plans` read a folder of book tables and
run one operator with its parameters; :mod:`bahi.streaming` keeps postings,
settlement and ledger totals current from streams.
"""

from bahi.sources.tables import Books, read_table

__all__ = ["Books", "read_table"]
