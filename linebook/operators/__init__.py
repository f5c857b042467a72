"""DataFrame-to-DataFrame operators that can be chained with `DataFrame.transform`."""
