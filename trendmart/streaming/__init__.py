"""Structured Streaming jobs that incrementally update tables as chunk files arrive.

Searches can arrive arbitrarily late and must still be counted, so no watermark could evict state.
The jobs therefore keep their state in the output tables instead of executor state stores: each
micro-batch is aggregated and merged into the affected partitions. Commits are keyed by batch ID,
which makes replays idempotent. Hot keys can also be salted within a batch, which state stores do
not allow.
"""
