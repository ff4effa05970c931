"""The warehouse: bronze, silver and gold models, reports and end-to-end jobs.

Models are pure functions of DataFrames.  Jobs (functions of a SparkSession and
the folder holding the raw extracts) read the extracts, run the models, write
to a warehouse where a step stores tables, and return a DataFrame.
"""
