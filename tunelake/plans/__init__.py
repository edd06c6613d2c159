"""Jobs over landed inputs, each a function of (spark, data_dir), and their reference SQL."""
