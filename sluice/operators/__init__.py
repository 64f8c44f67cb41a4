"""DataFrame -> DataFrame operators. Each works with ``df.transform`` on batches and streams."""
