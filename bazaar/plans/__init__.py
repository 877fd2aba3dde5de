"""End-to-end jobs.  Each module holds DataFrame-level functions plus thin
``*_job(spark, base)`` entry points that read the warehouse tables under
``base`` and return the job's result DataFrame."""
