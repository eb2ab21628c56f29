"""Structured Streaming jobs over the device collections.

Two exactly-once patterns are used:

* Ingest reads each micro-batch once, writes accepted rows by day and batch
  and rejected rows by batch, replacing only that batch's partitions (dynamic
  partition overwrite), so a batch replayed after a failure lands once.
* Windowed statistics and latest-state tables write, per micro-batch, a
  partial aggregate into ``<out>/batch_id=<n>`` with overwrite.  A replayed
  batch has the same id and the same input (offsets are logged before a batch
  runs), so it replaces its own output instead of adding to it.  Readers merge
  the partials with one ordinary aggregate.  No rows are ever dropped for
  lateness and no unbounded state store is kept; the partials are far smaller
  than the raw stream and can be compacted by rewriting their merge.
"""
