"""Jobs: multi-step pipelines and one entry point per report.

Each job in :mod:`txnflow.plans.jobs` takes a SparkSession and the folder
holding the feed's tables (``<name>.parquet`` each) and returns a DataFrame.
"""
