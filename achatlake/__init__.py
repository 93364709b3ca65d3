"""achatlake: a Spark batch lake for customer and purchase data.

Raw landed files become a bronze layer, rule-based cleaning produces the silver
layer, and a star schema with revenue KPIs and rollups forms the gold layer,
which is then published as document collections with a freshness log.

Everything is a ``DataFrame -> DataFrame`` function over Spark, so Catalyst
plans each output as one job and the work scales with the cluster.
"""

__version__ = "0.1.0"
