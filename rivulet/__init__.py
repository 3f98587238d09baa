"""rivulet: DataFrame operators, file jobs and stream metrics for school records and event feeds.

Every job is written with the DataFrame and SQL APIs, so Catalyst plans it and the cluster
distributes it. Subpackages:

- ``sources``: table loading, record parsing, file writers and readers.
- ``functions``: Column expressions (tokenizing, time parsing, integer text).
- ``operators``: reusable ``DataFrame -> DataFrame`` building blocks.
- ``plans``: the jobs over the school tables, one function per job, taking ``(spark, data_dir)``.
- ``streaming``: stream sources, the stream runner and the streaming metric jobs.
"""

__version__ = "0.1.0"
