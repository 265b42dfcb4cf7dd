"""DataFrame -> DataFrame operators of the event gateway."""
