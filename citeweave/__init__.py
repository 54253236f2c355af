"""citeweave: scholarly publication analytics as Spark DataFrame jobs.

From tables of papers, references, authorships, fields and institutions the
library selects cohorts, cleans and deduplicates paper extracts, computes
timelines and patent-citation histograms, builds citation and co-authorship
graphs, and exports them as tables, dashboard documents and size-limited graph
bundles.

Layout:

* ``sources``   – table schemas, readers and writers (Parquet, CSV, JSON).
* ``functions`` – column-level helpers (numeric parsing, header matching,
  file-order dedup).
* ``operators`` – DataFrame -> DataFrame building blocks grouped by topic.
* ``plans``     – whole jobs: read tables from a folder, run the operators,
  write outputs, return a DataFrame describing the result.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

from citeweave.session import build_session, output_dir, checkpoint_root

__all__ = ["build_session", "output_dir", "checkpoint_root"]
