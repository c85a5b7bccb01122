"""The analytics jobs, one module per domain; each query takes (spark, data_dir)."""
