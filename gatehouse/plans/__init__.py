"""Jobs: each reads a folder of input tables and runs one operator plan.

Every job function takes `(spark, data_dir)` plus keyword parameters, so a
scheduler can run it over any folder holding the input tables."""
