"""Models fitted on the full trip dataset using aggregations or MLlib, with inference in Spark."""
