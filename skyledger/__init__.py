"""skyledger: a Spark-native star-schema and recovery-analytics engine for long-format
aviation statistics.

Raw extracts (one metric per row, every figure as text) are staged under declared schemas,
normalised, conformed to shared dimensions, pivoted into fact tables, validated, and measured
against a fixed baseline year, all as DataFrame jobs.
"""

__version__ = "0.1.0"
