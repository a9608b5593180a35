"""Models trained on the silver layer. Spark aggregates sales into the statistics each model needs."""
