"""shoplake: retail orders, invoices, payments and returns analytics on Spark.

Layers follow the usual lakehouse split:

* bronze: landed CSV / JSON-lines feeds, typed, with rescued values and file lineage
  (``shoplake.sources`` for batch reads, ``shoplake.streaming`` for file streams);
* silver: cleaned tables under named drop-row rules (``shoplake.plans.silver``);
* gold: business tables (``shoplake.plans.gold``);
* metric views, customer-support lookups and return-policy analytics on top
  (``shoplake.plans.metrics``, ``shoplake.plans.support``, ``shoplake.plans.policy``,
  ``shoplake.plans.insights``).

Every transformation is a plain DataFrame function; I/O lives in ``sources``,
``streaming`` and ``plans.refresh``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
