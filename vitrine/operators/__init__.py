"""DataFrame -> DataFrame jobs over listings and the variant table."""
