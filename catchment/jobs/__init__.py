"""Built-in jobs that read from a landing zone.

Each job takes a SparkSession and the landing directory (`data_dir`) and returns its result. Keyword
arguments configure it. Jobs that write to a sink or keep state also take `work_dir`, which defaults to a
new shared directory. Rerunning with the same directory resumes the job and writes only new data.

Modules ending in `_sql` define equivalent DuckDB reference queries, which the tests compare against the jobs.
"""
