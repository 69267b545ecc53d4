"""Table-building plans: pure DataFrame-to-DataFrame functions, one per warehouse table or report.

Plans create no session, trigger no action and use no Python UDF; they only
declare the logical plan and leave physical choices to Spark.
"""
