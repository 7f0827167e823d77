"""Structured Streaming jobs that incrementally maintain Parquet tables.

Trips can arrive months late or have timestamps that are off by years, so no job uses a watermark:
it would drop late trips, and a far-future timestamp would make it drop everything. Without a
watermark, state is never evicted, which determines where each job stores it:

- Totals per zone, vendor, alarm or window are streaming aggregations in Spark's state store.
- Per-trip or per-sample state would make the state store as large as the lake. It is stored in
  Parquet tables instead, and each micro-batch reads only the affected month or day partitions.

All writes are idempotent, so results do not depend on batching, arrival order or restarts.
"""
