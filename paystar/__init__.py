"""paystar: Spark jobs that turn raw payment-transparency extracts into an audited star schema.

Layers: landing files -> Bronze (raw strings with lineage) -> Silver (typed, one current
row per payment) -> Gold (four dimensions and one fact), each gated by declarative
data-quality expectations whose results are kept as evidence.

Every transform is a ``DataFrame -> DataFrame`` function; jobs in :mod:`paystar.plans`
compose them over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
