"""Row-level building blocks: Spark SQL expressions, and the NumPy routines that run inside tasks."""
