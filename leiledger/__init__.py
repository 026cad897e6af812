"""leiledger: company-register feeds to a versioned ownership statement log, on Spark.

The library reads the three register feeds (legal entities, child-to-parent
relationships and reporting exceptions), keeps only record versions it has not
seen, and turns them into an append-only log of Beneficial Ownership Data
Standard v0.2 statements: new versions replace older statements, retirements
and deletions void them, and ownership edges are re-issued when an entity they
point at changes.  Every job is a DataFrame plan; see README.md.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
