"""tillpoint: Spark jobs for multi-store point-of-sale analytics.

Receipt lines land in an append-only raw ("bronze") Parquet layer; a
store-by-category report ("gold") is rebuilt from them; DataFrame operators
cover revenue KPIs, rankings, hourly and category breakdowns, data-quality
audits, layer reconciliation, cleaning, approximate counts, incremental
maintenance of the report, a seeded sales generator and a pluggable
language-model step that writes product reviews.

Every operator takes and returns DataFrames and leaves the session's
configuration alone; I/O lives in :mod:`tillpoint.sources` and the
end-to-end jobs in :mod:`tillpoint.plans` and :mod:`tillpoint.streaming`.
"""

__version__ = "0.1.0"
