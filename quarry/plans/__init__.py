"""Table-level jobs: each takes a SparkSession and the folder holding the
input tables, and returns the job's result as a DataFrame.  Jobs that write
files put them in a new folder under the session's checkpoint directory."""
