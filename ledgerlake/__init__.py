"""ledgerlake: a Spark warehouse for retail-bank extracts.

Raw text extracts are landed unchanged (bronze), cleaned into typed,
deduplicated tables (silver) and modelled as a star schema (gold).  Reporting
marts, business questions, data-quality reports and post-load assertions are
lazy DataFrames over those layers.  Every transformation is written with
built-in Spark expressions so that Catalyst can prune, push down and
code-generate it; Python only runs inside tasks for the two model scorers.
"""

__version__ = "0.1.0"
