"""ridelake: a Spark-native lakehouse for public-transport ridership feeds.

Raw monthly CSV deliveries of bus trips are ingested with lineage (bronze),
cleaned into typed, deduplicated rows (silver) and published as a star schema
(gold): a route-by-day fact table partitioned by service date plus route and
calendar dimensions.  Every step is a DataFrame -> DataFrame function, so
Catalyst plans each job end to end; I/O lives in ``sources`` and ``sinks``.
"""

from ridelake.spec import RidershipSpec, RIDERSHIP

__all__ = ["RidershipSpec", "RIDERSHIP"]
