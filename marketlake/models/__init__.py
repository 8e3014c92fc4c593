"""Models trained on the listings with Spark, each evaluated on held-out listings."""
