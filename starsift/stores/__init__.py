"""Materialized results that are updated incrementally instead of being fully recomputed.

A store is initialized once with ``load``, updated with ``merge`` and queried with ``read``. Merges
are idempotent, and review changes may arrive out of order. Each store supports one writer at a time.
"""
