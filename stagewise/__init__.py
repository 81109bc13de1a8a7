"""stagewise: funnel and lifecycle fact tables built from raw entity tables,
audit logs and stage histories, expressed as Spark DataFrame plans.

Subpackages:

* ``sources``    declared schemas, checked table loading and curated-table writes
* ``functions``  Column-level building blocks (labels, strict least/greatest,
                 link-id parsing, day arithmetic)
* ``operators``  generic DataFrame operators (top-1 per key, key spines,
                 stage transitions and milestones, skew-safe running counts,
                 band joins)
* ``plans``      the two models (hiring pairs, sales opportunities), their joint
                 refresh and the reports built on them
* ``streaming``  Structured Streaming versions of the log-driven tables
"""

__version__ = "0.1.0"
