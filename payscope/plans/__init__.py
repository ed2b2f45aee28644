"""Named jobs.  Each takes ``(spark, tables)`` -- a session and the folder
holding the stored tables -- and returns one result DataFrame."""
