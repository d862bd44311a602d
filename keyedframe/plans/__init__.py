"""Jobs over the media-metrics tables, grouped by the kind of work they do.

``reads`` scans, ``series`` per-video series, ``lookups`` key lookups,
``cogroups`` co-scans, ``feed`` change-feed application and save modes,
``copies`` copies, re-keyed writes and batching, ``estimates`` size and
distribution profiles, ``health`` client metric rollups.  Each module's
``.sql`` neighbours state expected results for the test-suite.
"""
