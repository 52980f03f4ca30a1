"""DataFrame -> DataFrame operators over the trade tables."""
