"""scorelens: Spark jobs for analysing how evaluators score language-model responses.

The data model is six tables around one fact table of scores (see ``scorelens.schema``).
Operators are plain functions from DataFrames to DataFrames; ``scorelens.plans`` wires them
into jobs that read a folder of Parquet tables, and ``scorelens.streaming`` keeps reports
current while scores stream in.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
