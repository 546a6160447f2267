"""End-to-end jobs.  Each job reads its inputs, does all of its work as Spark
plans and, where it publishes, returns the published rows as read back."""
