"""Statistical models that are fitted with Spark and scored with native column expressions."""
