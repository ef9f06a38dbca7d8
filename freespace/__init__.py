"""freespace: Spark jobs for car-park availability feeds.

A poller lands endpoint responses; each response lists one reading per
facility. Readings travel one per message on a topic, are decoded into an
archive partitioned by hour of day and day of month, upserted into a keyed
live table, and rolled up into hourly means that serve charts and maps.

Every transformation is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so batch jobs and Structured
Streaming queries share the same code.
"""

__version__ = "0.1.0"
