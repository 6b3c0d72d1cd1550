"""Jobs of (spark, tables_dir) that wire sources, operators and sinks together."""
