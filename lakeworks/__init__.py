"""lakeworks: data-lake jobs as plain PySpark functions over DataFrames.

Modules:

- ``lakeworks.sources``: readers and writers (Parquet, Avro, ORC, CSV, text, JDBC)
  and schema censuses that read only file headers and footers.
- ``lakeworks.operators``: DataFrame-in, DataFrame-out operators (audit logs,
  nested-column protection, lake tables and versions, text and retrieval).
- ``lakeworks.functions``: Column-building helpers shared by the operators.
- ``lakeworks.streaming``: Structured Streaming loads with checkpoints.
- ``lakeworks.plans``: end-to-end jobs that read the project's tables from a
  folder and return the result as a DataFrame.
"""

from lakeworks.session import build_session, shared_dir, run_dir

__all__ = ["build_session", "shared_dir", "run_dir"]
