"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Corrections can arrive years late and must still be applied, so no watermark could safely evict state. State
that grows with the market data is therefore kept in keyed tables; Spark's state store holds only hourly totals.
Each micro-batch upserts its rows, keeping the latest *delivery* regardless of arrival order, and
recomputes the affected results. Both steps are idempotent, so batch boundaries, replays and restarts don't
change the output.
"""
