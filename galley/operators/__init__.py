"""DataFrame -> DataFrame operators of the catering job."""
