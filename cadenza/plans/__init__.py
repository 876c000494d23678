"""Named analyses over a folder of staged tables, and the batch jobs that produce them."""
