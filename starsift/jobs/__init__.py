"""The two batch jobs, which read a snapshot of their sources and write results for serving."""
