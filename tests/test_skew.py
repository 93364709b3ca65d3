"""A customer holding a third of the purchases is split across tasks."""

from achatlake.plans import star


def test_hot_customer_join_is_split(spark):
    # Made-up purchases: customer 1 holds a third of 30,000 rows.
    n = 30000
    achats = spark.range(n).selectExpr(
        "id as id_achat", "case when id % 3 = 0 then 1 else id end as id_client",
        "date'2025-01-01' as date_achat", "cast(id % 500 as double) as montant", "'Mouse' as produit")
    clients = spark.range(n).selectExpr(
        "id as id_client", "concat('c', id) as nom", "concat('c', id, '@x.org') as email",
        "date'2024-01-01' as date_inscription", "'France' as pays")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        fact = star.fact_join(achats, clients)
        assert len(fact.collect()) == n
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "isSkewJoin=true" in plan or "skew=true" in plan, plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
