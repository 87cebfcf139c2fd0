"""Identifier-mapping ledger on Spark.

The package keeps emails and phone numbers from any number of source tables in a
ledger, batches the ones still unmapped into requests for a pseudonymous
advertising-id service, reconciles the answers back, re-queues mappings whose
salt bucket rotated, and reports on the state of all of it.  Every job is a
``DataFrame -> DataFrame`` plan; only :mod:`idledger.sources.store` writes and
only :mod:`idledger.operators.dispatch` calls out.

Layout:

* ``functions``  column expressions shared by the jobs (key forms, JSON, crypto)
* ``sources``    reading tables and the source list, the working-table store
* ``operators``  the table operators (collect, batch, rotate, reconcile, reports)
* ``plans``      runnable jobs over a data folder, one per published query
* ``streaming``  Structured Streaming versions of collect, rotation and reconcile
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
