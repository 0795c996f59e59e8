"""Independent row-by-row reference implementations, in pure Python, of jobs that cannot be expressed in SQL."""
