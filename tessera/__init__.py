"""Tessera: Spark-native analytics for movie ratings, labelled review text and web-shop orders.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters to the scan, prune columns and plan the
shuffles. Readers and writers live in :mod:`tessera.sources`; the analyses in
:mod:`tessera.plans`; ready-to-run jobs over a folder of tables in :mod:`tessera.jobs`.
"""

__version__ = "0.1.0"
