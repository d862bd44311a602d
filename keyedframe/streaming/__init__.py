"""Structured Streaming jobs: enrichment, rollups and change-feed application.

Every stream reads Parquet files as they arrive, checkpoints its progress in
the shared folder and writes through an exactly-once file sink or an
idempotent ``foreachBatch``, so a restart neither loses nor repeats input.
"""
