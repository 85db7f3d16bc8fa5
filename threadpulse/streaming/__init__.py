"""Structured Streaming jobs over the comment topic.

The topic is read once into a table of parsed messages (``ingest``); every
output is its own checkpointed query over that table.  Outputs written from
``foreachBatch`` go to one folder per micro-batch id, overwritten on a retry,
so a replayed batch replaces its own output instead of adding to it.
"""
