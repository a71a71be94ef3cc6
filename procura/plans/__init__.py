"""Named jobs: each reads the raw tables of a folder and returns the job's DataFrame."""
