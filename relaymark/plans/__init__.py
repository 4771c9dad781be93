"""Ready-made jobs.

Each job takes ``(spark, root)``, where ``root`` is the folder that holds the
tables as ``<name>.parquet`` (the message log ``topic_messages``, the stores
``lookup_keys`` and ``wide_lookup``, the change log ``lookup_mutations`` and
the consumer tables ``consumer_offsets`` and ``consumer_groups``), and
returns a DataFrame.  Streaming jobs run to completion, write their output
under the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""
