"""End-to-end analyses over the survey exports.

Each public job takes ``(spark, data_dir)``, reads the exports of that folder
with declared schemas, and returns its result as a DataFrame. Jobs that
publish a table write it under the session's shared work folder first and
return what they wrote. The composable transformations behind each job take
and return DataFrames, so they can be reused on any prepared input.
"""
