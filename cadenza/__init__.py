"""cadenza: session analytics over music listening logs, built on Spark DataFrames.

The package is organised the way a Spark job is:

* ``functions`` - column expressions (time parsing, text keys, ranking helpers);
* ``sources`` - readers and writers (TAB-separated logs, staged Parquet, the play feed);
* ``operators`` - DataFrame-to-DataFrame transformations (sessions, rankings, audits, ...);
* ``plans`` - named analyses over a folder of tables, and the batch jobs;
* ``streaming`` - Structured Streaming jobs over the play feed.

Operators are lazy: they never create a session, collect or print.
"""

__version__ = "0.1.0"
