"""DataFrame -> DataFrame operators of the audit and the channel mart."""
