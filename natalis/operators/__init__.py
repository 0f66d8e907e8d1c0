"""DataFrame -> DataFrame operators of the birth warehouse."""
