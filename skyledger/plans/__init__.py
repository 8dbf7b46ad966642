"""Query plans over a folder of source tables; each query takes (spark, source_dir)."""
