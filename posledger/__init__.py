"""posledger: point-of-sale import, reconciliation and master-data publishing on Spark.

Receipts, shifts and their child rows land from many checkout tills. The import side
fixes a batch of pending receipts, reconciles what was sold against what was paid,
repairs cent differences, posts balanced receipts to the back office and acknowledges
the source. The export side publishes changed master data to every checkout line that
is ready for it. Every step is a DataFrame function; the plans in ``posledger.plans``
compose them into batch jobs and ``posledger.streaming`` runs them continuously.
"""

__all__ = ["session", "keys"]
