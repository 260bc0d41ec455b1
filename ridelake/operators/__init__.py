"""DataFrame -> DataFrame operators of the ridership lakehouse."""
