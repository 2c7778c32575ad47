"""Jobs: each reads the input tables under a root folder, runs operators,
writes what the job must produce and returns its result as a DataFrame."""
