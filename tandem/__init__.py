"""tandem: privacy-preserving joint analytics for two parties on Spark.

A merchant and an e-wallet provider share customers. This library takes
consistent snapshots of their tables, derives repeatable partner datasets,
replaces personal identifiers by salted hashes or deterministic tokens, and
answers joint questions (list overlap, enrichment, segmentation) under join
rules and minimum group sizes. It also trains and scores a tier classifier,
scans and masks sensitive data and releases differentially private counts.

Everything is a DataFrame transformation: Catalyst plans it, Spark runs it.
"""

__version__ = "0.3.0"
