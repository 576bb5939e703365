"""fieldtab: Spark-native tabulation of household and enterprise survey exports.

The package turns coded questionnaire exports into report tables and chart
data: it keeps the latest submission per respondent, decodes answers against
choice lists, tabulates multi-select questions, ranks primary, secondary and
tertiary choices, and computes group profiles, ownership rates, Likert shares,
histograms and cumulative distributions. Every operator is a DataFrame
transformation built from Spark's own functions.

Layout:
    sources/    declared schemas, readers, writers and versioned tables
    functions/  column expressions (text, math, choice logic)
    operators/  DataFrame transformations (dedup, joins, reshaping, statistics)
    plans/      end-to-end analyses over the survey exports
    streaming/  Structured Streaming ingestion and monitoring jobs
"""

__version__ = "0.1.0"
