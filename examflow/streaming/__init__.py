"""Structured Streaming jobs over the registration feed and the landing folder.

Design: state lives in Spark's state store (exactly-once with checkpoints) at
the finest grain a result needs (event id, registration, or (window, type,
registration)); each micro-batch writes its changed rows to a change log under
``batch_id=<n>`` with overwrite, so a replayed batch rewrites the same folder.
Readers take the latest change per key and roll it up. No watermark drops
late events: the feed must count events however late they arrive.
"""
