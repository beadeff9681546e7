"""Jobs over a tables folder: each takes ``(spark, tables_dir, **parameters)`` and
returns a DataFrame. They wire sources, operators and sinks together."""
