"""Structured Streaming forms of the posting, tooth-chart and audit-feed jobs.

Each stream reads its source table as new files arrive, keeps its progress (and state) in a
checkpoint folder and writes through ``foreachBatch`` in a way that a replayed micro-batch
cannot write twice: appends are filtered against what the sink already holds, and changelogs
count one run per batch id, however often a batch is replayed.
"""
