"""DataFrame-to-DataFrame transformations. All are lazy and use built-in expressions."""
