"""Job entry points. Each job takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a location in the session's shared directory. Jobs
that can be expressed in plain SQL have an equivalent query stored alongside them, and the tests compare the results.
"""
