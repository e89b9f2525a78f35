"""streamtally: card-fraud rules, feed quality reports and text counts on Spark.

Subpackages:

* ``functions`` — column expressions for the exact parsing rules;
* ``sources`` — readers for landing tables, text files, landing folders and topics;
* ``operators`` — the jobs' logic, DataFrame in, DataFrame out;
* ``streaming`` — Structured Streaming forms with checkpointed state;
* ``sinks`` — text renderings and file layouts;
* ``plans`` — one function per job over a folder of landing tables.
"""
