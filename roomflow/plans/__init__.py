"""Named jobs: each reads the project tables under a base folder and returns
its result as a DataFrame.  They compose the operators with default
parameters and are the entry points a scheduler or notebook calls."""
